WITH present AS (
    UNPIVOT (SELECT 'access_orders' AS table_name, count(*) AS row_count,
                    count(nullif(COLUMNS(* EXCLUDE (tax_rate))::VARCHAR, '')),
                    count(if(isnan(tax_rate), NULL, tax_rate)) AS tax_rate
             FROM access_orders) ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    UNPIVOT (SELECT 'sql_orders' AS table_name, count(*) AS row_count, count(nullif(COLUMNS(*)::VARCHAR, ''))
             FROM sql_orders) ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    UNPIVOT (SELECT 'access_order_details' AS table_name, count(*) AS row_count, count(COLUMNS(*))
             FROM access_order_details) ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    UNPIVOT (SELECT 'sql_order_details' AS table_name, count(*) AS row_count, count(COLUMNS(*))
             FROM sql_order_details) ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    UNPIVOT (SELECT 'access_customers' AS table_name, count(*) AS row_count, count(nullif(COLUMNS(*)::VARCHAR, ''))
             FROM access_customers) ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    UNPIVOT (SELECT 'sql_customers' AS table_name, count(*) AS row_count, count(nullif(COLUMNS(*)::VARCHAR, ''))
             FROM sql_customers) ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    UNPIVOT (SELECT 'access_products' AS table_name, count(*) AS row_count, count(nullif(COLUMNS(*)::VARCHAR, ''))
             FROM access_products) ON COLUMNS(* EXCLUDE (table_name, row_count))
)
SELECT table_name, name AS column_name, row_count, row_count - value AS missing_count
FROM present
WHERE name <> 'row_no'
