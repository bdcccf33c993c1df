-- uses: period_facts
SELECT period, employee_name, delivery_status, count(DISTINCT bk_order_id) AS orders FROM period_facts GROUP BY ALL
