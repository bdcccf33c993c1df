WITH counted (dataset, row_count) AS (
    SELECT 'access_customers', count(*) FROM access_customers
    UNION ALL SELECT 'access_employees', count(*) FROM access_employees
    UNION ALL SELECT 'access_order_details', count(*) FROM access_order_details
    UNION ALL SELECT 'access_orders', count(*) FROM access_orders
    UNION ALL SELECT 'access_products', count(*) FROM access_products
    UNION ALL SELECT 'sql_customers', count(*) FROM sql_customers
    UNION ALL SELECT 'sql_employees', count(*) FROM sql_employees
    UNION ALL SELECT 'sql_employeeterritories', count(*) FROM sql_employeeterritories
    UNION ALL SELECT 'sql_order_details', count(*) FROM sql_order_details
    UNION ALL SELECT 'sql_orders', count(*) FROM sql_orders
    UNION ALL SELECT 'sql_region', count(*) FROM sql_region
    UNION ALL SELECT 'sql_territories', count(*) FROM sql_territories
)
SELECT dataset, row_count, count(*)::INT AS column_count
FROM counted JOIN information_schema.columns ON table_name = dataset AND column_name <> 'row_no'
GROUP BY ALL
