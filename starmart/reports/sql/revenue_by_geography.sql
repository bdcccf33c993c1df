-- uses: star_view
SELECT (3 - grouping(country) - grouping(client_region) - grouping(city))::INT AS level, country, client_region, city,
       coalesce(sum(total_amount), 0) AS revenue, count(DISTINCT bk_order_id) AS orders,
       count(DISTINCT sk_client) AS client_count
FROM (
    SELECT * REPLACE (coalesce(country, 'Unknown') AS country, coalesce(client_region, 'Unknown') AS client_region,
                      coalesce(city, 'Unknown') AS city)
    FROM star_view
)
GROUP BY ROLLUP (country, client_region, city)
HAVING count(*) > 0
