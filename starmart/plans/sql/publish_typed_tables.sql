-- uses: warehouse_census
SELECT table_name, primary_key, row_count - long_rows AS published_rows, long_rows AS rejected_rows
FROM warehouse_census
