-- uses: fact_sales, dim_date, dim_employee, dim_client
SELECT f.*, full_date, year, month, month_name, quarter,
       bk_employee_id, coalesce(employee_name, 'Unknown Employee') AS employee_name, title AS emp_title,
       e.city AS emp_city, e.country AS emp_country, sales_region, territories,
       bk_customer_id, company_name, c.city, c.country, c.region AS client_region,
       strftime(full_date, '%Y-%m') AS year_month
FROM fact_sales AS f
LEFT JOIN dim_date USING (sk_date)
LEFT JOIN dim_employee AS e USING (sk_employee)
LEFT JOIN dim_client AS c USING (sk_client)
