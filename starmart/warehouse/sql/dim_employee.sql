-- uses: winning_employees, winning_assignments, winning_territories, winning_regions
WITH lists AS (
    SELECT employeeid,
           string_agg(DISTINCT r.region, ', ' ORDER BY r.region) AS regions,
           string_agg(territory, ', ' ORDER BY row_no) AS names
    FROM winning_assignments
    LEFT JOIN winning_territories USING (territoryid)
    LEFT JOIN winning_regions AS r USING (regionid)
    GROUP BY employeeid
), staff AS (
    SELECT *, EXISTS (FROM sql_employeeterritories) AND EXISTS (FROM sql_territories) AS knowable
    FROM winning_employees
)
SELECT sk_employee, employeeid AS bk_employee_id, employee_name, title, city, country,
       CASE WHEN knowable THEN coalesce(regions, 'No Region') ELSE 'Unknown' END AS sales_region,
       CASE WHEN knowable THEN coalesce(names, 'No Territory') ELSE 'Unknown' END AS territories
FROM staff LEFT JOIN lists USING (employeeid)
