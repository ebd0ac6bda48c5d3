-- uses: orders_current, reviews_per_order
WITH progress AS (
    SELECT
        date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
        order_status,
        CASE
            WHEN order_delivered_customer_date IS NOT NULL AND review_score IS NOT NULL THEN 4
            WHEN order_delivered_customer_date IS NOT NULL THEN 3
            WHEN order_delivered_carrier_date IS NOT NULL THEN 2
            WHEN order_approved_at IS NOT NULL THEN 1
        END AS step
    FROM orders_current
    LEFT JOIN reviews_per_order USING (order_id)
    WHERE purchase_month IS NOT NULL
)
SELECT
    purchase_month,
    count(*) AS n_orders,
    count(*) FILTER (step >= 1) AS n_approved,
    count(*) FILTER (step >= 2) AS n_handed_over,
    count(*) FILTER (step >= 3) AS n_delivered,
    count(*) FILTER (step >= 4) AS n_reviewed,
    count(*) FILTER (order_status IN ('canceled', 'unavailable')) AS n_abandoned
FROM progress
GROUP BY purchase_month
