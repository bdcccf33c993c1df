-- uses: dim_client, fact_sales
SELECT *, row_number() OVER ranking AS client_rank, sum(revenue) OVER ranking AS cumulative_revenue,
       (sum(revenue) OVER ranking)::DOUBLE / nullif(sum(revenue) OVER (), 0) * 100 AS cumulative_pct
FROM (
    SELECT bk_customer_id, coalesce(sum(total_amount), 0) AS revenue
    FROM dim_client LEFT JOIN fact_sales USING (sk_client)
    WHERE bk_customer_id IS NOT NULL
    GROUP BY ALL
)
WINDOW ranking AS (ORDER BY revenue DESC, bk_customer_id)
