-- uses: line_rows, dated_order_rows, customer_rows, employee_rows
WITH own_lines AS (
    FROM line_rows QUALIFY row_number() OVER (PARTITION BY source, orderid, productid ORDER BY row_no) = 1
), own_orders AS (
    FROM dated_order_rows QUALIFY row_number() OVER (PARTITION BY source, orderid ORDER BY row_no) = 1
), own_clients AS (
    SELECT source, bk_customer_id AS customerid, row_number() OVER (ORDER BY source, min(row_no)) AS sk_client
    FROM customer_rows GROUP BY source, bk_customer_id
), own_employees AS (
    SELECT source, employeeid, first(employee_name ORDER BY row_no) AS employee_name,
           row_number() OVER (ORDER BY source, min(row_no)) AS sk_employee
    FROM employee_rows GROUP BY source, employeeid
)
SELECT row_number() OVER (ORDER BY source, own_lines.row_no) AS fact_id, orderid AS bk_order_id, sk_client,
       sk_employee, sk_date, quantity, unit_price, discount, total_amount, delivery_status, source, employee_name
FROM own_lines
JOIN own_orders USING (source, orderid)
LEFT JOIN own_clients USING (source, customerid)
LEFT JOIN own_employees USING (source, employeeid)
