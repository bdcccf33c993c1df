-- uses: numeric_columns, numeric_cells
SELECT table_name, column_name, count(value) AS value_count, avg(value) AS mean, median(value) AS median,
       stddev_samp(value - origin) AS std, min(value) AS min_value, max(value) AS max_value
FROM numeric_columns
LEFT JOIN (SELECT *, min(value) OVER (PARTITION BY table_name, column_name) AS origin FROM numeric_cells)
    USING (table_name, column_name)
GROUP BY ALL
