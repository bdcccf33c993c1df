-- uses: star_view, top_clients_by_revenue
WITH facts AS (
    SELECT * REPLACE (coalesce(company_name, 'Unknown Client') AS company_name) FROM star_view WHERE year = 2024
), grid AS (
    SELECT printf('2024-%02d', month) AS year_month, company_name, employee_name
    FROM generate_series(1, 12) AS months (month), top_clients_by_revenue, (SELECT DISTINCT employee_name FROM facts)
    WHERE period = '2024'
), cells AS (
    SELECT year_month, company_name, employee_name, coalesce(sum(total_amount), 0) AS revenue
    FROM grid LEFT JOIN facts USING (year_month, company_name, employee_name)
    GROUP BY ALL
)
SELECT *, CASE WHEN revenue > 0 THEN 'sales' WHEN revenue = 0 THEN 'gap' END AS layer FROM cells
