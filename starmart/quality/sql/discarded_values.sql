-- uses: order_rows, line_rows, customer_rows, employee_rows
WITH declared (entity, names) AS (
    VALUES ('orders', ['employeeid', 'customerid', 'orderdate', 'shippeddate']),
           ('order_details', ['unitprice', 'quantity', 'discount']),
           ('customers', ['companyname', 'city', 'country', 'region']),
           ('employees', ['firstname', 'lastname', 'title', 'city', 'country']),
           ('territories', ['territorydescription', 'regionid']),
           ('region', ['regiondescription'])
), raw_rows (entity, source, row_no, key, cells) AS (
    SELECT 'orders', source, row_no, [orderid::VARCHAR], [employeeid::VARCHAR, customerid, orderdate, shippeddate]
    FROM order_rows
    UNION ALL
    SELECT 'order_details', source, row_no, [orderid::VARCHAR, productid::VARCHAR],
           [unit_price::VARCHAR, quantity::VARCHAR, discount::VARCHAR]
    FROM line_rows
    UNION ALL
    SELECT 'customers', source, row_no, [bk_customer_id], [companyname, city, country, region] FROM customer_rows
    UNION ALL
    SELECT 'employees', source, row_no, [employeeid::VARCHAR], [firstname, lastname, title, city, country]
    FROM employee_rows
    UNION ALL
    SELECT 'territories', 'sql', row_no, [territoryid], [territorydescription, regionid::VARCHAR] FROM sql_territories
    UNION ALL
    SELECT 'region', 'sql', row_no, [regionid::VARCHAR], [regiondescription] FROM sql_region
), dropped AS (
    SELECT entity, cells, first_value(cells) OVER same_key AS kept
    FROM raw_rows
    WINDOW same_key AS (PARTITION BY entity, key ORDER BY source, row_no)
    QUALIFY row_number() OVER same_key > 1
)
SELECT entity, column_name, count(cells) AS dropped_rows,
       count(*) FILTER (cells[place] IS DISTINCT FROM kept[place]) AS differing_rows,
       count(*) FILTER (cells[place] IS NOT NULL AND kept[place] IS NULL) AS filling_rows
FROM (SELECT entity, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM declared)
LEFT JOIN dropped USING (entity)
GROUP BY ALL
