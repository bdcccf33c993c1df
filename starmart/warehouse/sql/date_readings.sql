-- uses: order_rows
-- The timestamp of every readable order or shipped date.
WITH spelled AS (
    SELECT written, trim(written, $WHITE_SPACE) AS value
    FROM (SELECT orderdate AS written FROM order_rows UNION SELECT shippeddate FROM order_rows)
), parsed AS (
    SELECT written,
           CASE WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                THEN try_cast(value AS TIMESTAMP)
                WHEN regexp_full_match(value, '\d\d?/\d\d?/\d{4}')
                THEN coalesce(try_strptime(value, '%m/%d/%Y'), try_strptime(value, '%d/%m/%Y'))
           END AS moment
    FROM spelled
)
SELECT * FROM parsed WHERE year(moment) BETWEEN 1678 AND 2261
