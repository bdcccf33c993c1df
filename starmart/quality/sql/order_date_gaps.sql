-- uses: dated_order_rows
WITH busy AS (
    SELECT DISTINCT source, order_ts::DATE AS full_date FROM dated_order_rows WHERE order_ts IS NOT NULL
)
SELECT a.source, a.full_date + 1 AS first_day, b.full_date - 1 AS last_day, (b.full_date - a.full_date - 1)::INT AS days
FROM busy AS a ASOF JOIN busy AS b ON a.source = b.source AND a.full_date < b.full_date
WHERE b.full_date - a.full_date > 7
