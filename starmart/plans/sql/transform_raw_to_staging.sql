-- uses: dim_date, dim_client, dim_employee, fact_sales
SELECT 'cleaned_sales' AS dataset, count(*) AS row_count, min(fact_id) AS min_key, max(fact_id) AS max_key,
       coalesce(sum(total_amount), 0) AS revenue
FROM fact_sales
UNION ALL SELECT 'cleaned_date', count(*), min(sk_date), max(sk_date), NULL FROM dim_date
UNION ALL SELECT 'cleaned_clients', count(*), min(sk_client), max(sk_client), NULL FROM dim_client
UNION ALL SELECT 'cleaned_employees', count(*), min(sk_employee), max(sk_employee), NULL FROM dim_employee
