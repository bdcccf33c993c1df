-- uses: territory_assignments
SELECT (3 - grouping(employee_name) - grouping(territory))::INT AS level, region, employee_name, territory,
       count(*) AS assignments
FROM territory_assignments
WHERE region IS NOT NULL AND employee_name IS NOT NULL AND territory IS NOT NULL
GROUP BY region, ROLLUP (employee_name, territory)
