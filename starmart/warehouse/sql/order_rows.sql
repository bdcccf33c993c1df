-- Every order row of both sources. 'access' sorts before 'sql', which is also the order in which they win.
SELECT *,
       nullif(upper(trim(raw_customerid, $WHITE_SPACE)), '') AS customerid,
       CASE WHEN trim(shippeddate, $WHITE_SPACE) <> '' THEN 'Delivered' ELSE 'Not Delivered' END AS delivery_status
FROM (
    SELECT 'sql' AS source, row_no, orderid, customerid AS raw_customerid, employeeid, orderdate, shippeddate,
           NULL AS notes
    FROM sql_orders
    UNION ALL
    SELECT 'access', row_no, order_id, customer_id::VARCHAR, employee_id, order_date, shipped_date, notes
    FROM access_orders
)
