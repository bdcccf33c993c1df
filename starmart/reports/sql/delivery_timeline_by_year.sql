-- uses: star_view, year_options
SELECT year, month, monthname(make_date(year, month, 1)) AS month_name,
       coalesce(delivery_status, 'Not Delivered') AS delivery_status, count(DISTINCT bk_order_id) AS orders
FROM (SELECT year, unnest(generate_series(1, 12))::INT AS month FROM year_options)
LEFT JOIN star_view USING (year, month)
GROUP BY ALL
