-- uses: orders_current
SELECT
    purchase_month,
    payment_type,
    count(*) AS n_payments,
    count(DISTINCT order_id) AS n_orders,
    sum(payment_value)::DECIMAL(20, 2) AS amount,
    sum(payment_value) / nullif(sum(sum(payment_value)) OVER (PARTITION BY purchase_month), 0)
        AS amount_share,
    avg(payment_installments) AS mean_installments
FROM order_payments
JOIN (
    SELECT order_id, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month
    FROM orders_current
) USING (order_id)
WHERE payment_value IS NOT NULL AND purchase_month IS NOT NULL
GROUP BY purchase_month, payment_type
