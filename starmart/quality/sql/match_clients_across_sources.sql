-- uses: winning_customers
WITH RECURSIVE clients AS (
    SELECT bk_customer_id, regexp_replace(coalesce(phone, businessphone), '[^0-9]', '', 'g') AS digits,
           upper(trim(companyname, $WHITE_SPACE)) AS name, upper(trim(city, $WHITE_SPACE)) AS town
    FROM winning_customers
    WHERE bk_customer_id IS NOT NULL
), links AS (
    SELECT bk_customer_id, [digits] AS link FROM clients WHERE length(digits) >= 7
    UNION ALL
    SELECT bk_customer_id, [name, town] FROM clients WHERE name <> '' AND town <> ''
), lowest (bk_customer_id, group_key) USING KEY (bk_customer_id) AS (
    SELECT bk_customer_id, bk_customer_id FROM clients
    UNION ALL
    SELECT other.bk_customer_id, min(changed.group_key)
    FROM lowest AS changed
    JOIN links AS own ON own.bk_customer_id = changed.bk_customer_id
    JOIN links AS other ON other.link = own.link
    JOIN recurring.lowest AS known ON known.bk_customer_id = other.bk_customer_id
    WHERE changed.group_key < known.group_key
    GROUP BY other.bk_customer_id
)
SELECT *, count(*) OVER (PARTITION BY group_key) AS group_size FROM lowest
