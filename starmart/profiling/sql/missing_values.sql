-- uses: column_completeness
SELECT table_name, column_name, missing_count, missing_count / row_count * 100 AS missing_pct
FROM column_completeness
WHERE missing_count > 0
