-- uses: winning_assignments
WITH RECURSIVE pairs AS (
    FROM winning_assignments WHERE employeeid IS NOT NULL AND territoryid IS NOT NULL
), lowest (employeeid, group_id) USING KEY (employeeid) AS (
    SELECT DISTINCT employeeid, employeeid FROM pairs
    UNION ALL
    SELECT colleague.employeeid, min(changed.group_id)
    FROM lowest AS changed
    JOIN pairs AS own ON own.employeeid = changed.employeeid
    JOIN pairs AS colleague ON colleague.territoryid = own.territoryid
    JOIN recurring.lowest AS known ON known.employeeid = colleague.employeeid
    WHERE changed.group_id < known.group_id
    GROUP BY colleague.employeeid
), sizes AS (
    SELECT group_id, count(DISTINCT employeeid) AS group_employees, count(DISTINCT territoryid) AS group_territories
    FROM lowest JOIN pairs USING (employeeid)
    GROUP BY group_id
)
SELECT employeeid, group_id, group_employees, group_territories FROM lowest JOIN sizes USING (group_id)
