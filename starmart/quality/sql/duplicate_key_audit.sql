WITH entities (entity) AS (
    VALUES ('orders'), ('order_details'), ('customers'), ('employees'), ('employeeterritories'), ('territories'),
           ('region')
), keyed (entity, source, id, content) AS (
    SELECT 'orders', 'sql', [orderid]::VARCHAR[], hash(*COLUMNS(* EXCLUDE (row_no))) FROM sql_orders
    UNION ALL SELECT 'orders', 'access', [order_id], hash(*COLUMNS(* EXCLUDE (row_no))) FROM access_orders
    UNION ALL SELECT 'order_details', 'sql', [orderid, productid], hash(*COLUMNS(* EXCLUDE (row_no)))
              FROM sql_order_details
    UNION ALL SELECT 'order_details', 'access', [order_id, product_id], hash(*COLUMNS(* EXCLUDE (row_no)))
              FROM access_order_details
    UNION ALL SELECT 'customers', 'sql', [nullif(upper(trim(customerid, $WHITE_SPACE)), '')],
                     hash(*COLUMNS(* EXCLUDE (row_no, customerid)))
              FROM sql_customers
    UNION ALL SELECT 'customers', 'access', [id], hash(*COLUMNS(* EXCLUDE (row_no))) FROM access_customers
    UNION ALL SELECT 'employees', 'sql', [employeeid], hash(*COLUMNS(* EXCLUDE (row_no))) FROM sql_employees
    UNION ALL SELECT 'employees', 'access', [id], hash(*COLUMNS(* EXCLUDE (row_no))) FROM access_employees
    UNION ALL SELECT 'employeeterritories', 'sql', [employeeid::VARCHAR, territoryid], 0 FROM sql_employeeterritories
    UNION ALL SELECT 'territories', 'sql', [territoryid], hash(*COLUMNS(* EXCLUDE (row_no))) FROM sql_territories
    UNION ALL SELECT 'region', 'sql', [regionid], hash(*COLUMNS(* EXCLUDE (row_no))) FROM sql_region
), per_source AS (
    SELECT entity, id, source, count(*) AS n, count(DISTINCT content) > 1 AS disagrees FROM keyed GROUP BY ALL
), per_key AS (
    SELECT entity, id, sum(n) AS n, count(*) AS sources, bool_or(disagrees) AS disagrees FROM per_source GROUP BY ALL
)
SELECT entity, coalesce(sum(n), 0)::BIGINT AS raw_rows, count(n) AS kept_rows,
       coalesce(sum(n - 1), 0)::BIGINT AS dropped_rows, count(*) FILTER (n > 1) AS repeated_keys,
       count(*) FILTER (sources > 1) AS cross_source_keys, count(*) FILTER (disagrees) AS conflicting_keys
FROM entities LEFT JOIN per_key USING (entity)
GROUP BY entity
