-- uses: order_rows
SELECT table_name, (row_number() OVER (whole ORDER BY n DESC, id))::INT AS customer_rank, id AS customerid, n AS orders,
       avg(n) OVER whole AS mean_orders, median(n::DOUBLE) OVER whole AS median_orders, max(n) OVER whole AS max_orders
FROM (
    SELECT source || '_orders' AS table_name, raw_customerid AS id, count(*) AS n
    FROM order_rows
    WHERE raw_customerid <> ''
    GROUP BY ALL
)
WINDOW whole AS (PARTITION BY table_name)
QUALIFY customer_rank <= 5
