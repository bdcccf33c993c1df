-- uses: line_rows, order_rows
SELECT source, outcome, count(*) AS line_count, count(*) - count(total_amount) AS null_amounts,
       coalesce(sum(total_amount), 0) AS amount
FROM (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY orderid, productid ORDER BY source, row_no) > 1 THEN 'repeated'
                   WHEN orderid IN (SELECT orderid FROM order_rows) THEN 'loaded'
                   ELSE 'no_order' END AS outcome
    FROM line_rows
)
GROUP BY ALL
