-- uses: order_rows
SELECT table_name, status AS delivery_status, n AS orders, n / sum(n) OVER (PARTITION BY table_name) * 100 AS share_pct
FROM (
    SELECT source || '_orders' AS table_name,
           CASE WHEN shippeddate <> '' THEN 'Delivered' ELSE 'Not Delivered' END AS status, count(*) AS n
    FROM order_rows
    GROUP BY ALL
)
