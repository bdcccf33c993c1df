-- uses: client_facts
WITH gaps AS (
    SELECT bk_customer_id, full_date - lag(full_date) OVER (PARTITION BY bk_customer_id ORDER BY full_date) AS gap
    FROM (SELECT DISTINCT bk_customer_id, full_date FROM client_facts)
)
SELECT bk_customer_id, min(full_date) AS first_date, max(full_date) AS last_date,
       ((SELECT max(full_date) FROM client_facts) - max(full_date))::INT AS recency_days,
       count(DISTINCT bk_order_id) AS orders, coalesce(sum(total_amount), 0) AS revenue,
       coalesce(sum(total_amount), 0)::DOUBLE / count(DISTINCT bk_order_id) AS mean_order_value, median_gap_days
FROM client_facts
JOIN (SELECT bk_customer_id, median(gap::DOUBLE) AS median_gap_days FROM gaps GROUP BY ALL) USING (bk_customer_id)
GROUP BY bk_customer_id, median_gap_days
