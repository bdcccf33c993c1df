SELECT *, (unit_price * quantity * (1 - discount))::DECIMAL(37, 10) AS total_amount
FROM (
    SELECT 'sql' AS source, row_no, orderid, productid, quantity, unitprice AS unit_price, discount
    FROM sql_order_details
    UNION ALL
    SELECT 'access', row_no, order_id, product_id, quantity, unit_price, discount FROM access_order_details
)
