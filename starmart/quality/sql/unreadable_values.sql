-- uses: dated_order_rows
-- In tables that have the declared types, only dates can be unreadable.
SELECT source || '_orders' AS table_name, stem || if(source = 'access', '_date', 'date') AS column_name, value,
       count(*) AS row_count
FROM (
    SELECT source, 'order' AS stem, orderdate AS value FROM dated_order_rows WHERE order_ts IS NULL
    UNION ALL
    SELECT source, 'shipped', shippeddate FROM dated_order_rows WHERE shipped_ts IS NULL
)
WHERE trim(value, $WHITE_SPACE) <> ''
GROUP BY ALL
