-- uses: numeric_cells
WITH exact AS (
    SELECT table_name, column_name, value::VARCHAR::DECIMAL(30, 8) AS value FROM numeric_cells
), quartiles AS (
    SELECT table_name, column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM exact
    GROUP BY ALL
)
SELECT table_name, column_name, q1::DOUBLE AS q1, q3::DOUBLE AS q3, count(*) AS outlier_count,
       min(value)::DOUBLE AS min_outlier, max(value)::DOUBLE AS max_outlier
FROM exact JOIN quartiles USING (table_name, column_name)
WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
GROUP BY ALL
