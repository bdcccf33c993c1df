-- uses: dim_client, dim_employee, fact_sales
-- The date dimension is derived from readable dates alone, so it misses nothing.
WITH cells AS (
    SELECT 'DimClient' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_client) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'DimEmployee', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_employee) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'FactSales', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_sales) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) - count(nullif(cell, '')) AS missing_count,
       missing_count / count(*) * 100 AS missing_pct
FROM cells
GROUP BY table_name, column_name
HAVING missing_count > 0
