-- uses: territory_assignments, winning_orders
SELECT territoryid, territory, region, count(row_no) AS orders,
       count(*) FILTER (delivery_status = 'Delivered') AS delivered,
       count(*) FILTER (delivery_status = 'Delivered') / nullif(count(row_no), 0) * 100 AS delivered_pct,
       avg(elapsed) FILTER (elapsed >= 0) AS mean_days, median(elapsed::DOUBLE) FILTER (elapsed >= 0) AS median_days
FROM territory_assignments
LEFT JOIN (SELECT *, shipped_ts::DATE - order_ts::DATE AS elapsed FROM winning_orders) ON employeeid = bk_employee_id
GROUP BY ALL
