-- uses: numeric_columns
WITH cells AS (
    SELECT 'access_order_details' AS table_name, *
    FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no, date_allocated))::DOUBLE FROM access_order_details)
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL
    SELECT 'sql_order_details', * FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::DOUBLE FROM sql_order_details)
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
), shifted AS (
    SELECT * REPLACE (value - min(value) OVER (PARTITION BY table_name, column_name) AS value) FROM cells
), measured AS (
    SELECT table_name, a.column_name AS column_a, b.column_name AS column_b, count(*) AS pair_count,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS r
    FROM shifted AS a JOIN shifted AS b USING (table_name, row_no)
    GROUP BY ALL
), grid AS (
    SELECT table_name, a.column_name AS column_a, b.column_name AS column_b
    FROM numeric_columns AS a JOIN numeric_columns AS b USING (table_name)
    WHERE table_name IN ('access_order_details', 'sql_order_details')
)
SELECT table_name, column_a, column_b, coalesce(pair_count, 0) AS pair_count, r AS correlation
FROM grid LEFT JOIN measured USING (table_name, column_a, column_b)
