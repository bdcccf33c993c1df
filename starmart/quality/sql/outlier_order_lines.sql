-- uses: consolidate_order_lines
WITH measured AS (
    FROM (SELECT source, row_no, orderid, productid, quantity::DECIMAL(19, 4) AS quantity, unit_price
          FROM consolidate_order_lines)
    UNPIVOT (value FOR measure IN (quantity, unit_price))
), quartiles AS (
    SELECT productid, measure, quantile_cont(value::DECIMAL(30, 8), 0.25) AS q1,
           quantile_cont(value::DECIMAL(30, 8), 0.75) AS q3
    FROM measured
    GROUP BY ALL
)
SELECT source, row_no, measure, orderid, productid, value,
       (q1 - 1.5 * (q3 - q1))::DOUBLE AS lower_fence, (q3 + 1.5 * (q3 - q1))::DOUBLE AS upper_fence
FROM measured JOIN quartiles USING (productid, measure)
WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
