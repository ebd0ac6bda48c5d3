-- uses: orders_current, customer_profiles, seller_profiles, silver_products_translated
SELECT
    order_id, order_item_id, product_id, seller_id, price, freight_value,
    order_status, order_purchase_timestamp, delivery_delay_days,
    customer_unique_id, customer_state, seller_state, product_category_name_english AS category
FROM order_items
LEFT JOIN orders_current USING (order_id)
LEFT JOIN customer_profiles USING (customer_id)
LEFT JOIN seller_profiles USING (seller_id)
LEFT JOIN silver_products_translated USING (product_id)
