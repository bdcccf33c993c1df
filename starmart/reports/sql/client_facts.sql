-- uses: star_view
SELECT *, date_trunc('month', full_date)::DATE AS first_day
FROM star_view
WHERE full_date IS NOT NULL AND bk_customer_id IS NOT NULL
