SELECT *, nullif(concat_ws(' ', nullif(firstname, ''), nullif(lastname, '')), '') AS employee_name
FROM (
    SELECT 'sql' AS source, row_no, employeeid, firstname, lastname, title, city, country FROM sql_employees
    UNION ALL
    SELECT 'access', row_no, id, first_name, last_name, job_title, city, country_region FROM access_employees
)
