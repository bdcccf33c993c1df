-- uses: star_view
SELECT *, rank() OVER (PARTITION BY year ORDER BY revenue DESC) AS revenue_rank
FROM (
    SELECT year, bk_employee_id, employee_name, coalesce(sum(total_amount), 0) AS revenue,
           count(DISTINCT bk_order_id) AS orders, count(DISTINCT sk_client) AS client_count,
           count(DISTINCT bk_order_id) FILTER (delivery_status = 'Delivered')
               / count(DISTINCT bk_order_id) * 100 AS delivered_pct
    FROM star_view
    WHERE year IS NOT NULL AND sk_employee IS NOT NULL
    GROUP BY ALL
)
