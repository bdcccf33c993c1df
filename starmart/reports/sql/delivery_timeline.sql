-- uses: star_view
WITH axis AS (
    SELECT strftime(unnest(generate_series(date_trunc('month', min(full_date)), max(full_date), INTERVAL 1 MONTH)),
                    '%Y-%m') AS year_month
    FROM star_view
)
SELECT year_month, coalesce(delivery_status, 'Not Delivered') AS delivery_status,
       count(DISTINCT bk_order_id) AS orders
FROM axis LEFT JOIN star_view USING (year_month)
GROUP BY ALL
