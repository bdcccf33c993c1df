WITH priced (table_name, column_name) AS (
    VALUES ('access_products', 'list_price'), ('access_order_details', 'unit_price'), ('sql_order_details', 'unitprice')
), prices AS (
    SELECT *, count(price) OVER (PARTITION BY column_name, price) AS uses
    FROM (
        SELECT 'list_price' AS column_name, list_price AS price FROM access_products
        UNION ALL SELECT 'unit_price', unit_price FROM access_order_details
        UNION ALL SELECT 'unitprice', unitprice FROM sql_order_details
    )
)
SELECT table_name, column_name, avg(price::DOUBLE) AS mean, median(price::DOUBLE) AS median,
       first(price ORDER BY uses DESC, price) AS mode, stddev_samp(price::DOUBLE) AS std
FROM priced LEFT JOIN prices USING (column_name)
GROUP BY ALL
