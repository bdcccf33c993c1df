-- uses: star_view
SELECT year, count(fact_id) AS fact_rows
FROM (SELECT unnest(generate_series(min(year), max(year)))::INT AS year FROM star_view)
LEFT JOIN star_view USING (year)
GROUP BY year
