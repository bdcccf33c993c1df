-- One row per value of every numeric raw column, with NaN as null.
WITH cells AS (
    SELECT 'access_orders' AS table_name, *
    FROM (SELECT COLUMNS('_id$|^shipping_fee$|^taxes$|^tax_rate$')::DOUBLE FROM access_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sql_orders', * FROM (SELECT orderid::DOUBLE AS orderid, employeeid::DOUBLE AS employeeid FROM sql_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'access_order_details', *
    FROM (SELECT COLUMNS(* EXCLUDE (row_no, date_allocated))::DOUBLE FROM access_order_details)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sql_order_details', * FROM (SELECT COLUMNS(* EXCLUDE (row_no))::DOUBLE FROM sql_order_details)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'access_products', * FROM (SELECT COLUMNS('product_id|list_price')::DOUBLE FROM access_products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'access_customers', 'id', id::DOUBLE FROM access_customers
)
SELECT table_name, column_name, if(isnan(value), NULL, value) AS value FROM cells
