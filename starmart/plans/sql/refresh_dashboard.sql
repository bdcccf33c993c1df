-- uses: kpi_summary, employee_delivery, client_delivery, delivery_timeline, delivery_timeline_by_year
-- uses: region_delivery_hierarchy, revenue_trend_yearly, revenue_trend_monthly, revenue_cube, revenue_cube_for_year
-- uses: territory_distribution
WITH reports (report, row_count, total) AS (
    SELECT 'kpi_summary', count(*), sum(revenue) FROM kpi_summary
    UNION ALL SELECT 'employee_delivery', count(*), sum(orders)::BIGINT FROM employee_delivery
    UNION ALL SELECT 'client_delivery', count(*), sum(orders)::BIGINT FROM client_delivery
    UNION ALL SELECT 'delivery_timeline', count(*), sum(orders)::BIGINT FROM delivery_timeline
    UNION ALL SELECT 'delivery_timeline_by_year', count(*), sum(orders)::BIGINT FROM delivery_timeline_by_year
    UNION ALL SELECT 'region_delivery_hierarchy', count(*), sum(orders)::BIGINT FROM region_delivery_hierarchy
    UNION ALL SELECT 'revenue_trend_yearly', count(*), sum(revenue) FROM revenue_trend_yearly
    UNION ALL SELECT 'revenue_trend_monthly', count(*), sum(revenue) FROM revenue_trend_monthly
    UNION ALL SELECT 'revenue_cube', count(*), sum(revenue) FROM revenue_cube
    UNION ALL SELECT 'revenue_cube_for_year', count(*), sum(revenue) FROM revenue_cube_for_year
    UNION ALL SELECT 'territory_distribution', count(*), sum(assignments)::BIGINT FROM territory_distribution
)
SELECT report, row_count, coalesce(total, 0) AS total FROM reports
