-- uses: consolidate_order_lines, winning_orders
SELECT strftime(order_ts, '%Y-%m') AS year_month, count(*) AS line_count, count(DISTINCT orderid) AS orders,
       coalesce(sum(total_amount), 0) AS revenue
FROM consolidate_order_lines JOIN winning_orders USING (orderid)
WHERE order_ts IS NOT NULL
GROUP BY ALL
