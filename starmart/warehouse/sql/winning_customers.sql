-- uses: customer_rows
SELECT * FROM customer_rows QUALIFY row_number() OVER (PARTITION BY bk_customer_id ORDER BY source, row_no) = 1
