-- uses: order_rows, line_rows, customer_rows, employee_rows
WITH checked (table_name, column_name, entity) AS (
    VALUES ('access_order_details', 'order_id', 'order'), ('sql_order_details', 'orderid', 'order'),
           ('access_order_details', 'product_id', 'product'), ('sql_order_details', 'productid', 'product'),
           ('access_orders', 'customer_id', 'customer'), ('sql_orders', 'customerid', 'customer'),
           ('access_orders', 'employee_id', 'employee'), ('sql_orders', 'employeeid', 'employee'),
           ('sql_employeeterritories', 'employeeid', 'employee'),
           ('sql_employeeterritories', 'territoryid', 'territory'), ('sql_territories', 'regionid', 'region')
), pointers (table_name, entity, row_no, value) AS (
    SELECT source || '_orders', 'customer', row_no, customerid FROM order_rows
    UNION ALL SELECT source || '_orders', 'employee', row_no, employeeid FROM order_rows
    UNION ALL SELECT source || '_order_details', 'order', row_no, orderid FROM line_rows
    UNION ALL SELECT source || '_order_details', 'product', row_no, productid FROM line_rows
    UNION ALL SELECT 'sql_employeeterritories', 'employee', row_no, employeeid FROM sql_employeeterritories
    UNION ALL SELECT 'sql_employeeterritories', 'territory', row_no, territoryid FROM sql_employeeterritories
    UNION ALL SELECT 'sql_territories', 'region', row_no, regionid FROM sql_territories
), known (entity, value, listed) AS (
    SELECT 'customer', bk_customer_id, true FROM customer_rows
    UNION SELECT 'employee', employeeid, true FROM employee_rows
    UNION SELECT 'order', orderid, true FROM order_rows
    UNION SELECT 'product', product_id, true FROM access_products
    UNION SELECT 'territory', territoryid, true FROM sql_territories
    UNION SELECT 'region', regionid, true FROM sql_region
)
SELECT table_name, column_name, count(row_no) AS row_count, count(row_no) - count(value) AS null_rows,
       count(value) FILTER (listed IS NULL) AS orphan_rows,
       count(DISTINCT value) FILTER (listed IS NULL) AS orphan_values
FROM checked LEFT JOIN pointers USING (table_name, entity) LEFT JOIN known USING (entity, value)
GROUP BY ALL
