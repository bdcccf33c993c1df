-- uses: star_view
SELECT year, month, month_name, coalesce(sum(total_amount), 0) AS revenue
FROM star_view
WHERE year IS NOT NULL
GROUP BY ALL
