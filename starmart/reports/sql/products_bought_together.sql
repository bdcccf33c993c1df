-- uses: line_rows, order_rows
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY productid) AS support
    FROM (
        SELECT DISTINCT orderid, productid FROM line_rows SEMI JOIN order_rows USING (orderid)
        WHERE productid IS NOT NULL
    )
)
SELECT a.productid AS product_a, b.productid AS product_b, count(*) AS pair_orders,
       a.support AS orders_a, b.support AS orders_b,
       count(*) * (SELECT count(DISTINCT orderid) FROM baskets) / (a.support * b.support) AS lift
FROM baskets AS a JOIN baskets AS b ON a.orderid = b.orderid AND a.productid < b.productid
GROUP BY a.productid, b.productid, a.support, b.support
HAVING count(*) >= 3
