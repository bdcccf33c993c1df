-- uses: employee_rows, winning_orders
WITH names AS (
    SELECT employeeid, first(employee_name ORDER BY row_no) FILTER (source = 'access') AS access_name,
           first(employee_name ORDER BY row_no) FILTER (source = 'sql') AS sql_name
    FROM employee_rows
    WHERE employeeid IS NOT NULL
    GROUP BY employeeid
)
SELECT *, (SELECT count(*) FROM winning_orders AS o WHERE source = 'sql' AND o.employeeid = names.employeeid)
          AS miscredited_orders
FROM names
WHERE upper(trim(access_name, $WHITE_SPACE)) <> upper(trim(sql_name, $WHITE_SPACE))
