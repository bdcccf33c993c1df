-- uses: column_outliers
SELECT * FROM column_outliers WHERE table_name IN ('access_order_details', 'sql_order_details', 'access_products')
