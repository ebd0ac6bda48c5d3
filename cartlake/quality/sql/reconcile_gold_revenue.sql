-- uses: silver_orders_enriched
SELECT
    CASE
        WHEN times IS NULL THEN 'no_order'
        WHEN times = 0 THEN 'not_delivered'
        WHEN times = 1 THEN 'counted_once'
        ELSE 'counted_repeatedly'
    END AS bucket,
    count(*) AS n_payments,
    coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS source_value,
    coalesce(sum(payment_value * times), 0)::DECIMAL(20, 2) AS gold_value
FROM order_payments
LEFT JOIN (
    SELECT order_id, count(*) FILTER (order_status = 'delivered') AS times
    FROM silver_orders_enriched
    GROUP BY order_id
) USING (order_id)
GROUP BY bucket
