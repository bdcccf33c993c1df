-- uses: column_statistics
SELECT * FROM column_statistics WHERE regexp_matches(table_name, '^(access|sql)_(orders|order_details|products)$')
