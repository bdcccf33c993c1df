SELECT * REPLACE (
    nullif(order_date, '') AS order_date, nullif(shipped_date, '') AS shipped_date,
    nullif(ship_name, '') AS ship_name, nullif(ship_address, '') AS ship_address, nullif(ship_city, '') AS ship_city,
    nullif(ship_state_province, '') AS ship_state_province, nullif(ship_zip_postal_code, '') AS ship_zip_postal_code,
    nullif(ship_country_region, '') AS ship_country_region, nullif(payment_type, '') AS payment_type,
    nullif(notes, '') AS notes, if(isnan(tax_rate), NULL, tax_rate) AS tax_rate, nullif(tax_status, '') AS tax_status
)
FROM access_orders
