-- uses: sales
WITH monthly AS (
    SELECT
        customer_state,
        date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
        sum(payment_value)::DECIMAL(20, 2) AS revenue,
        count(DISTINCT order_id) AS n_orders
    FROM sales
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT
    m.*,
    m.revenue / nullif(earlier.revenue, 0) - 1 AS growth,
    sum(m.revenue) OVER (PARTITION BY m.customer_state ORDER BY m.purchase_month)::DECIMAL(20, 2)
        AS running_revenue
FROM monthly m
LEFT JOIN monthly earlier
    ON earlier.customer_state IS NOT DISTINCT FROM m.customer_state
    AND earlier.purchase_month + INTERVAL 1 MONTH = m.purchase_month
