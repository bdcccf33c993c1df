SELECT table_name, column_name
FROM information_schema.columns
WHERE regexp_matches(data_type, '^(BIGINT|INTEGER|DOUBLE|DECIMAL)') AND column_name <> 'row_no'
