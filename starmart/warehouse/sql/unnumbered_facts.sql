-- uses: consolidate_order_lines, winning_orders, dim_client, winning_employees
SELECT l.source, l.row_no, orderid AS bk_order_id, sk_client, sk_employee, sk_date,
       quantity, unit_price, discount, total_amount, delivery_status
FROM consolidate_order_lines AS l
JOIN winning_orders AS o USING (orderid)
LEFT JOIN dim_client ON bk_customer_id = o.customerid
LEFT JOIN winning_employees USING (employeeid)
