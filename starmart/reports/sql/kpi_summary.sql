-- uses: period_facts
SELECT *, delivered / total_orders * 100 AS delivered_pct, not_delivered / total_orders * 100 AS not_delivered_pct
FROM (
    SELECT period, coalesce(sum(total_amount), 0) AS revenue, count(DISTINCT bk_order_id) AS total_orders,
           count(DISTINCT bk_order_id) FILTER (delivery_status = 'Delivered') AS delivered,
           count(DISTINCT bk_order_id) FILTER (delivery_status = 'Not Delivered') AS not_delivered
    FROM period_facts
    GROUP BY period
)
