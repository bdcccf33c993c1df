-- uses: winning_customers
SELECT row_number() OVER (ORDER BY source, row_no) AS sk_client, bk_customer_id, companyname AS company_name,
       city, country, region
FROM winning_customers
