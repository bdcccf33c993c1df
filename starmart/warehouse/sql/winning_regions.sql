SELECT regionid, nullif(trim(regiondescription, $WHITE_SPACE), '') AS region
FROM sql_region
WHERE regionid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY regionid ORDER BY row_no) = 1
