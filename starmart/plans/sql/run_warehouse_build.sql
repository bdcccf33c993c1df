-- uses: warehouse_census
-- Extraction turns empty text into null.
SELECT table_name, row_count, null_cells + empty_cells AS null_cells,
       CASE WHEN row_count = 0 THEN 'empty' WHEN null_cells + empty_cells > 0 THEN 'warning' ELSE 'ok' END AS status,
       row_count > 0 AS passed
FROM warehouse_census
