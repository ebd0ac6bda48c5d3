-- uses: buyer_orders, payments_per_order
SELECT
    *,
    1 + (5 * (rank() OVER (ORDER BY -recency_days) - 1) // count(*) OVER ())::INTEGER AS r_score,
    1 + (5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER ())::INTEGER AS f_score,
    1 + (5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT
        customer_unique_id,
        (max(max(bought)) OVER () - max(bought))::INTEGER AS recency_days,
        count(*) AS n_orders,
        coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS spend
    FROM buyer_orders
    LEFT JOIN payments_per_order USING (order_id)
    GROUP BY customer_unique_id
)
