-- uses: winning_assignments, winning_employees, winning_territories, winning_regions
SELECT employeeid AS bk_employee_id, territoryid, employee_name, title, r.region, territory
FROM winning_assignments
JOIN winning_employees USING (employeeid)
JOIN winning_territories USING (territoryid)
JOIN winning_regions AS r USING (regionid)
