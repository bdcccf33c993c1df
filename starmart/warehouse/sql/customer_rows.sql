-- uses: union_customer_sources
SELECT *, nullif(upper(trim(customerid, $WHITE_SPACE)), '') AS bk_customer_id FROM union_customer_sources
