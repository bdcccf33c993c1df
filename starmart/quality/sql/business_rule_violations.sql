-- uses: winning_orders, consolidate_order_lines
WITH verdicts AS (
    SELECT 'orders' AS entity, *
    FROM (
        SELECT source, customerid IS NULL AS no_customer, employeeid IS NULL AS no_employee,
               order_ts IS NULL AS unreadable_order_date,
               delivery_status = 'Delivered' AND shipped_ts IS NULL AS unreadable_shipped_date,
               shipped_ts::DATE < order_ts::DATE AS shipped_before_ordered
        FROM winning_orders
    ) UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (source))))
    UNION ALL
    SELECT 'order_details', *
    FROM (
        SELECT source, productid IS NULL AS no_product, total_amount IS NULL AS no_amount,
               quantity = 0 AS zero_quantity, unit_price <= 0 AS price_not_positive,
               discount < 0 OR discount >= 1 AS discount_out_of_range
        FROM consolidate_order_lines
    ) UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (source))))
)
SELECT entity, source, rule, count(*) AS row_count, count(*) FILTER (broken) AS violations,
       count(*) FILTER (broken) / count(*) * 100 AS violation_pct
FROM verdicts
GROUP BY ALL
