-- uses: employee_rows
SELECT row_number() OVER (ORDER BY source, row_no) AS sk_employee, *
FROM (SELECT * FROM employee_rows QUALIFY row_number() OVER (PARTITION BY employeeid ORDER BY source, row_no) = 1)
