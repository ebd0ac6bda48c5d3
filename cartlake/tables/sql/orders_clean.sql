-- uses: dated_orders
SELECT
    * EXCLUDE (order_approved_at, order_delivered_carrier_date),
    (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INTEGER
        AS delivery_delay_days
FROM dated_orders
WHERE order_id IS NOT NULL
