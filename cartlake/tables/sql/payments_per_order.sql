SELECT
    order_id,
    count(*) AS n_payments,
    sum(payment_value)::DECIMAL(20, 2) AS payment_value,
    first(payment_type ORDER BY payment_sequential NULLS LAST, payment_type NULLS LAST)
        AS payment_type
FROM order_payments
WHERE order_id IS NOT NULL
GROUP BY order_id
