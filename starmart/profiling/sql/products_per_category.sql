SELECT category, count(*) AS products FROM access_products WHERE category <> '' GROUP BY category
