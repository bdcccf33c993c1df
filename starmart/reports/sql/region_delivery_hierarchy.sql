-- uses: period_facts
SELECT period, (3 - grouping(employee_name) - grouping(delivery_status))::INT AS level,
       sales_region, employee_name, delivery_status, count(DISTINCT bk_order_id) AS orders
FROM period_facts
WHERE sales_region IS NOT NULL
GROUP BY period, sales_region, ROLLUP (employee_name, delivery_status)
