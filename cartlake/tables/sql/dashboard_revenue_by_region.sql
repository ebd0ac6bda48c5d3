-- uses: gold_revenue_by_region
SELECT row_number() OVER (ORDER BY total_ca DESC, customer_state NULLS LAST) AS rank_no, *
FROM gold_revenue_by_region
