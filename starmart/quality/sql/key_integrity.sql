-- uses: dim_date, dim_client, dim_employee, fact_sales
WITH checked (table_name, column_name, key_kind) AS (
    VALUES ('DimDate', 'sk_date', 'primary'), ('DimClient', 'sk_client', 'primary'),
           ('DimEmployee', 'sk_employee', 'primary'), ('FactSales', 'fact_id', 'primary'),
           ('DimClient', 'bk_customer_id', 'business'), ('DimEmployee', 'bk_employee_id', 'business'),
           ('FactSales', 'sk_date', 'foreign'), ('FactSales', 'sk_client', 'foreign'),
           ('FactSales', 'sk_employee', 'foreign')
), cells (table_name, column_name, value) AS (
    SELECT 'DimDate', 'sk_date', sk_date::VARCHAR FROM dim_date
    UNION ALL SELECT 'DimClient', 'sk_client', sk_client FROM dim_client
    UNION ALL SELECT 'DimClient', 'bk_customer_id', bk_customer_id FROM dim_client
    UNION ALL SELECT 'DimEmployee', 'sk_employee', sk_employee FROM dim_employee
    UNION ALL SELECT 'DimEmployee', 'bk_employee_id', bk_employee_id FROM dim_employee
    UNION ALL SELECT 'FactSales', 'fact_id', fact_id FROM fact_sales
    UNION ALL SELECT 'FactSales', 'sk_date', sk_date FROM fact_sales
    UNION ALL SELECT 'FactSales', 'sk_client', sk_client FROM fact_sales
    UNION ALL SELECT 'FactSales', 'sk_employee', sk_employee FROM fact_sales
), judged AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name, value) AS uses,
           bool_or(table_name <> 'FactSales') OVER (PARTITION BY column_name, value) AS listed
    FROM cells
)
SELECT table_name, column_name, key_kind, count(uses) - count(value) AS null_rows,
       CASE WHEN key_kind <> 'foreign' THEN count(DISTINCT value) FILTER (uses > 1) END AS duplicate_values,
       CASE WHEN key_kind = 'foreign' THEN count(value) FILTER (NOT listed) END AS orphan_rows
FROM checked LEFT JOIN judged USING (table_name, column_name)
GROUP BY table_name, column_name, key_kind
