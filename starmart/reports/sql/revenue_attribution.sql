-- uses: period_facts
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY period), 0)::DOUBLE * 100 AS revenue_pct
FROM (
    SELECT period, year IS NOT NULL AS has_date, sk_client IS NOT NULL AS has_client,
           sk_employee IS NOT NULL AS has_employee, count(DISTINCT bk_order_id) AS orders,
           coalesce(sum(total_amount), 0) AS revenue
    FROM period_facts
    GROUP BY ALL
)
