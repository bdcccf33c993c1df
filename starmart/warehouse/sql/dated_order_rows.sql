-- uses: order_rows, date_readings
SELECT order_rows.*, ordered.moment AS order_ts, shipped.moment AS shipped_ts,
       coalesce(strftime(ordered.moment, '%Y%m%d')::INT, 19000101) AS sk_date
FROM order_rows
LEFT JOIN date_readings AS ordered ON ordered.written = orderdate
LEFT JOIN date_readings AS shipped ON shipped.written = shippeddate
