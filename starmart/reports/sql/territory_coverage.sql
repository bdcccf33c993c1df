-- uses: winning_assignments, winning_employees, winning_territories, winning_regions
WITH staffing AS (
    SELECT territoryid, employeeid, count(*) OVER (PARTITION BY territoryid) AS staff
    FROM winning_assignments SEMI JOIN winning_employees USING (employeeid)
)
SELECT regionid, r.region, count(DISTINCT territoryid) AS territory_count,
       count(DISTINCT territoryid) FILTER (staff IS NULL) AS uncovered,
       count(DISTINCT territoryid) FILTER (staff = 1) AS single_covered,
       count(DISTINCT territoryid) FILTER (staff > 1) AS multi_covered,
       count(DISTINCT employeeid) AS employee_count
FROM winning_regions AS r
LEFT JOIN winning_territories USING (regionid)
LEFT JOIN staffing USING (territoryid)
GROUP BY ALL
