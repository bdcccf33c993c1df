-- uses: consolidate_order_lines, winning_orders, winning_customers, winning_employees
SELECT l.source, l.row_no, orderid, productid, quantity, unit_price AS unitprice, discount,
       o.customerid, employeeid, orderdate, o.notes,
       companyname, c.city, c.country, c.lastname, c.notes AS notes_cust,
       e.lastname AS lastname_emp, e.city AS city_emp, e.country AS country_emp,
       product_name AS productname, list_price AS listprice, category
FROM consolidate_order_lines AS l
JOIN winning_orders AS o USING (orderid)
LEFT JOIN winning_customers AS c ON bk_customer_id = o.customerid
LEFT JOIN winning_employees AS e USING (employeeid)
LEFT JOIN (SELECT DISTINCT * FROM access_products) ON product_id = productid
