-- uses: orders_current, customer_profiles
SELECT order_id, customer_unique_id, order_purchase_timestamp::DATE AS bought
FROM orders_current
JOIN customer_profiles USING (customer_id)
WHERE order_status = 'delivered' AND bought IS NOT NULL AND customer_unique_id IS NOT NULL
