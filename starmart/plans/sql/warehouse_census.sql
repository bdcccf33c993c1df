-- uses: dim_date, dim_client, dim_employee, fact_sales
-- Each warehouse table's rows, null cells, cells of empty text, and rows with a text of more than 255 characters.
WITH tables (table_name, staging_name, primary_key) AS (
    VALUES ('DimDate', 'cleaned_date', 'sk_date'), ('DimClient', 'cleaned_clients', 'sk_client'),
           ('DimEmployee', 'cleaned_employees', 'sk_employee'), ('FactSales', 'cleaned_sales', 'fact_id')
), stored (table_name, cells) AS (
    SELECT 'DimDate', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_date)
    UNION ALL SELECT 'DimClient', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_client)
    UNION ALL SELECT 'DimEmployee', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_employee)
    UNION ALL SELECT 'FactSales', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_sales)
)
SELECT table_name, staging_name, primary_key, count(cells) AS row_count,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
       coalesce(sum(len([cell FOR cell IN cells IF cell = ''])), 0)::BIGINT AS empty_cells,
       count(*) FILTER (list_max([length(cell) FOR cell IN cells]) > 255) AS long_rows
FROM tables LEFT JOIN stored USING (table_name)
GROUP BY ALL
