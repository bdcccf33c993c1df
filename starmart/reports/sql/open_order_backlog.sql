-- uses: winning_orders
WITH spans AS (
    SELECT order_ts::DATE AS opening,
           CASE WHEN delivery_status = 'Delivered' THEN greatest(order_ts::DATE, shipped_ts::DATE) END AS closing
    FROM winning_orders
    WHERE order_ts IS NOT NULL
), axis AS (
    SELECT unnest(generate_series(min(opening), max(greatest(opening, closing)), INTERVAL 1 DAY))::DATE AS full_date
    FROM spans
), daily AS (
    SELECT full_date, (SELECT count(*) FROM spans WHERE opening = full_date) AS opened,
           (SELECT count(*) FROM spans WHERE closing = full_date) AS closed
    FROM axis
)
SELECT *, (sum(opened - closed) OVER (ORDER BY full_date))::BIGINT AS backlog FROM daily
