-- uses: star_view, year_options, top_clients_by_revenue
WITH grid AS (
    SELECT year, company_name, employee_name
    FROM year_options, top_clients_by_revenue, (SELECT DISTINCT employee_name FROM star_view)
    WHERE period = 'All Years'
), cells AS (
    SELECT year, company_name, employee_name, coalesce(sum(total_amount), 0) AS revenue
    FROM grid
    LEFT JOIN (SELECT * REPLACE (coalesce(company_name, 'Unknown Client') AS company_name) FROM star_view)
        USING (year, company_name, employee_name)
    GROUP BY ALL
)
SELECT *, CASE WHEN revenue > 0 THEN 'sales' WHEN revenue = 0 THEN 'gap' END AS layer FROM cells
