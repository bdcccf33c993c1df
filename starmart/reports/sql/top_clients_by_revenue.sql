-- uses: period_facts
SELECT period, (row_number() OVER (PARTITION BY period ORDER BY revenue DESC, name))::INT AS client_rank,
       name AS company_name, revenue
FROM (
    SELECT period, coalesce(company_name, 'Unknown Client') AS name, coalesce(sum(total_amount), 0) AS revenue
    FROM period_facts
    GROUP BY ALL
)
QUALIFY client_rank <= 10
