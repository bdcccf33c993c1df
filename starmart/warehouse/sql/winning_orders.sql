-- uses: dated_order_rows
SELECT * FROM dated_order_rows QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY source, row_no) = 1
