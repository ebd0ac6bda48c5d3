SELECT
    order_id,
    billed,
    paid,
    (coalesce(paid, 0) - coalesce(billed, 0))::DECIMAL(20, 2) AS difference,
    CASE
        WHEN billed IS NULL THEN 'no_items'
        WHEN paid IS NULL THEN 'no_payments'
        WHEN paid > billed THEN 'overpaid'
        ELSE 'underpaid'
    END AS finding
FROM (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0))::DECIMAL(20, 2) AS billed
    FROM order_items
    GROUP BY order_id
)
FULL JOIN (
    SELECT order_id, sum(coalesce(payment_value, 0))::DECIMAL(20, 2) AS paid
    FROM order_payments
    GROUP BY order_id
) USING (order_id)
WHERE order_id IS NOT NULL AND billed IS DISTINCT FROM paid
