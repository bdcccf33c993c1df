-- uses: period_facts
SELECT period, company_name, delivery_status, count(DISTINCT bk_order_id) AS orders
FROM period_facts
WHERE company_name IS NOT NULL
GROUP BY ALL
