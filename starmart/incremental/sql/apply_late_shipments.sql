-- uses: fact_sales, order_rows, winning_orders
WITH shipped_later AS (
    SELECT DISTINCT orderid AS bk_order_id, true AS changed
    FROM winning_orders AS winner JOIN order_rows AS later USING (orderid, source)
    WHERE later.row_no > winner.row_no AND later.delivery_status = 'Delivered'
      AND winner.delivery_status = 'Not Delivered'
)
SELECT fact_id, bk_order_id, sk_date, total_amount,
       CASE WHEN changed THEN 'Delivered' ELSE delivery_status END AS delivery_status,
       coalesce(changed, false) AS changed
FROM fact_sales LEFT JOIN shipped_later USING (bk_order_id)
