SELECT employeeid, territoryid, min(row_no) AS row_no FROM sql_employeeterritories GROUP BY ALL
