-- uses: dated_order_rows
SELECT source, row_no, order_ts, sk_date FROM dated_order_rows
