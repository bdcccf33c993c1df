-- uses: client_facts
WITH axis AS (
    SELECT bk_customer_id, unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH))::DATE AS first_day
    FROM client_facts
    GROUP BY bk_customer_id
), series AS (
    SELECT bk_customer_id, strftime(first_day, '%Y-%m') AS year_month, count(DISTINCT bk_order_id) AS orders,
           coalesce(sum(total_amount), 0) AS revenue
    FROM axis LEFT JOIN client_facts USING (bk_customer_id, first_day)
    GROUP BY bk_customer_id, first_day
)
SELECT *, sum(revenue) OVER (history ROWS 11 PRECEDING) AS trailing_revenue,
       sum(revenue) OVER history AS lifetime_revenue
FROM series
WINDOW history AS (PARTITION BY bk_customer_id ORDER BY year_month)
