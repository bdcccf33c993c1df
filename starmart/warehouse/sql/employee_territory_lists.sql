-- uses: dim_employee
SELECT bk_employee_id, territories, sales_region FROM dim_employee WHERE bk_employee_id IS NOT NULL
