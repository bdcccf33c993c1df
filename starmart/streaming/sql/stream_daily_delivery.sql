-- uses: dated_order_rows
SELECT source, sk_date, count(*) FILTER (delivery_status = 'Delivered') AS delivered,
       count(*) FILTER (delivery_status = 'Not Delivered') AS not_delivered
FROM (
    FROM dated_order_rows
    WHERE orderid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, orderid ORDER BY row_no DESC) = 1
)
GROUP BY ALL
