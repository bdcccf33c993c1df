-- uses: dated_order_rows, line_rows, customer_rows, employee_rows
-- The winners are chosen twice, once with each source as the favourite. Both choices keep the same order ids.
WITH favourites (favourite) AS (
    VALUES ('access'), ('sql')
), headers AS (
    SELECT * FROM dated_order_rows, favourites
    QUALIFY row_number() OVER (PARTITION BY favourite, orderid ORDER BY source <> favourite, row_no) = 1
), lines AS (
    SELECT * FROM line_rows, favourites
    QUALIFY row_number() OVER (PARTITION BY favourite, orderid, productid ORDER BY source <> favourite, row_no) = 1
), clients AS (
    SELECT favourite, bk_customer_id AS customerid, [bk_customer_id, companyname] AS client
    FROM customer_rows, favourites
    QUALIFY row_number() OVER (PARTITION BY favourite, bk_customer_id ORDER BY source <> favourite, row_no) = 1
), staff AS (
    SELECT favourite, employeeid, [employeeid::VARCHAR, employee_name] AS employee FROM employee_rows, favourites
    QUALIFY row_number() OVER (PARTITION BY favourite, employeeid ORDER BY source <> favourite, row_no) = 1
), amounts AS (
    SELECT favourite, orderid, count(*) AS fact_rows, coalesce(sum(total_amount), 0) AS revenue FROM lines GROUP BY ALL
), built AS (
    SELECT favourite, orderid, client, employee, sk_date, delivery_status, fact_rows, revenue
    FROM headers
    JOIN amounts USING (favourite, orderid)
    LEFT JOIN clients USING (favourite, customerid)
    LEFT JOIN staff USING (favourite, employeeid)
), compared AS (
    SELECT a.revenue AS revenue_before, b.revenue AS revenue_after, [aspect FOR aspect IN [
        if(a.client IS DISTINCT FROM b.client, 'client', NULL),
        if(a.employee IS DISTINCT FROM b.employee, 'employee', NULL),
        if(a.sk_date <> b.sk_date, 'date', NULL),
        if(a.delivery_status <> b.delivery_status, 'delivery_status', NULL),
        if(a.fact_rows <> b.fact_rows OR a.revenue <> b.revenue, 'lines', NULL)
    ] IF aspect IS NOT NULL] AS aspects
    FROM built AS a JOIN built AS b ON a.orderid = b.orderid AND a.favourite = 'access' AND b.favourite = 'sql'
)
SELECT change, count(*) AS orders, sum(revenue_before) AS revenue_before, sum(revenue_after) AS revenue_after
FROM (SELECT *, unnest(if(len(aspects) = 0, ['unchanged'], aspects)) AS change FROM compared)
GROUP BY change
