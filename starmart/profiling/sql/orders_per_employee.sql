-- uses: order_rows
SELECT source || '_orders' AS table_name, employeeid, count(*) AS orders,
       avg(count(*)) OVER (PARTITION BY source) AS mean_orders,
       median(count(*)::DOUBLE) OVER (PARTITION BY source) AS median_orders
FROM order_rows
WHERE employeeid IS NOT NULL
GROUP BY source, employeeid
