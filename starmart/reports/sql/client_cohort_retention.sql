-- uses: client_facts
WITH facts AS (
    SELECT *, min(first_day) OVER (PARTITION BY bk_customer_id) AS cohort, max(first_day) OVER () AS latest
    FROM client_facts
), grid AS (
    SELECT cohort, count(DISTINCT bk_customer_id) AS cohort_size,
           unnest(generate_series(cohort, latest, INTERVAL 1 MONTH))::DATE AS first_day
    FROM facts
    GROUP BY cohort, latest
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, first_day)::INT AS months_since,
       cohort_size, count(DISTINCT bk_customer_id) AS active_clients,
       count(DISTINCT bk_customer_id) / cohort_size * 100 AS retention_pct, coalesce(sum(total_amount), 0) AS revenue
FROM grid LEFT JOIN facts USING (cohort, first_day)
GROUP BY cohort, first_day, cohort_size
