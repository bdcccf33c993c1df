-- uses: winning_orders
SELECT DISTINCT order_ts::DATE AS full_date, sk_date, year(order_ts)::INT AS year, month(order_ts)::INT AS month,
       monthname(order_ts) AS month_name, quarter(order_ts)::INT AS quarter
FROM winning_orders
WHERE order_ts IS NOT NULL
