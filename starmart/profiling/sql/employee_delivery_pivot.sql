-- uses: order_rows
SELECT source || '_orders' AS table_name, employeeid, count(nullif(shippeddate, '')) AS delivered,
       count(*) - count(nullif(shippeddate, '')) AS not_delivered
FROM order_rows
WHERE employeeid IS NOT NULL
GROUP BY ALL
