SELECT territoryid, regionid, nullif(trim(territorydescription, $WHITE_SPACE), '') AS territory
FROM sql_territories
WHERE territoryid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY territoryid ORDER BY row_no) = 1
