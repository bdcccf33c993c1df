-- uses: column_completeness, column_statistics, column_outliers
SELECT table_name, column_name, row_count, missing_count, mean, median, std,
       CASE WHEN value_count IS NOT NULL THEN coalesce(outlier_count, 0) END AS outlier_count
FROM column_completeness
LEFT JOIN column_statistics USING (table_name, column_name)
LEFT JOIN column_outliers USING (table_name, column_name)
WHERE starts_with(table_name, 'access_')
