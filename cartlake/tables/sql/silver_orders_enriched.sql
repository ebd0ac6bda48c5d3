-- uses: orders_clean, payments_per_order, reviews_per_order
SELECT
    order_id, customer_id, customer_state, customer_city, order_status,
    order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date,
    delivery_delay_days, payment_value, payment_type, review_score
FROM orders_clean
LEFT JOIN customers USING (customer_id)
LEFT JOIN payments_per_order USING (order_id)
LEFT JOIN reviews_per_order USING (order_id)
