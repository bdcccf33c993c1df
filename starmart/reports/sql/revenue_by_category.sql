-- uses: consolidate_order_lines, winning_orders
SELECT year(order_ts)::INT AS year, coalesce(nullif(upper(trim(category, $WHITE_SPACE)), ''), 'Unknown') AS category,
       count(*) AS line_count, coalesce(sum(quantity), 0)::DECIMAL(38, 10) AS quantity,
       coalesce(sum(total_amount), 0) AS revenue,
       coalesce(sum(quantity * list_price) FILTER (total_amount IS NOT NULL), 0)::DECIMAL(38, 10) AS list_value,
       (sum(total_amount) FILTER (list_price IS NOT NULL))::DOUBLE
           / nullif(sum(quantity * list_price) FILTER (total_amount IS NOT NULL), 0) * 100 AS realized_pct
FROM consolidate_order_lines
JOIN winning_orders USING (orderid)
LEFT JOIN (SELECT DISTINCT * FROM access_products) ON product_id = productid
WHERE order_ts IS NOT NULL
GROUP BY 1, 2
