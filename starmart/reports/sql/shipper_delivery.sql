-- uses: winning_orders
-- Only the access source records shippers.
SELECT source, shipper_id AS shipperid, count(*) AS orders,
       count(*) FILTER (delivery_status = 'Delivered') AS delivered, delivered / orders * 100 AS delivered_pct,
       avg(elapsed) FILTER (elapsed >= 0) AS mean_days, median(elapsed::DOUBLE) FILTER (elapsed >= 0) AS median_days,
       coalesce(sum(shipping_fee), 0)::DECIMAL(38, 10) AS shipping_fees
FROM (SELECT *, shipped_ts::DATE - order_ts::DATE AS elapsed FROM winning_orders WHERE source = 'access')
JOIN access_orders USING (row_no)
WHERE shipper_id IS NOT NULL
GROUP BY source, shipper_id
