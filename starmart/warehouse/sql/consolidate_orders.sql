-- uses: winning_orders
SELECT source, row_no, orderid, customerid, employeeid, order_ts, delivery_status FROM winning_orders
