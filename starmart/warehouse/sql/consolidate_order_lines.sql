-- uses: line_rows
SELECT * FROM line_rows QUALIFY row_number() OVER (PARTITION BY orderid, productid ORDER BY source, row_no) = 1
