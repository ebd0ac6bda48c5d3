-- uses: buyer_orders
WITH cohorts AS (
    SELECT
        customer_unique_id,
        date_trunc('month', min(bought))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', min(bought))) AS cohort_size
    FROM buyer_orders
    GROUP BY customer_unique_id
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, bought)::INTEGER AS months_since,
    count(DISTINCT customer_unique_id) AS n_buyers,
    cohort_size,
    count(DISTINCT customer_unique_id) / cohort_size AS retention
FROM buyer_orders
JOIN cohorts USING (customer_unique_id)
GROUP BY cohort_month, months_since, cohort_size
