-- uses: star_view
-- Each fact once under 'All Years' and, if it is dated, once more under its year.
SELECT 'All Years' AS period, * FROM star_view
UNION ALL
SELECT year::VARCHAR, * FROM star_view WHERE year IS NOT NULL
