-- uses: orders_current, customer_profiles, seller_profiles, zip_locations
SELECT
    product_id,
    freight_value,
    delivery_delay_days,
    2 * 6371 * asin(sqrt(
        sin(radians(c.lat - s.lat) / 2) ** 2
        + cos(radians(s.lat)) * cos(radians(c.lat)) * sin(radians(c.lng - s.lng) / 2) ** 2
    )) AS km
FROM order_items
JOIN orders_current USING (order_id)
LEFT JOIN customer_profiles USING (customer_id)
LEFT JOIN seller_profiles USING (seller_id)
LEFT JOIN zip_locations c ON c.zip_prefix = customer_zip_code_prefix
LEFT JOIN zip_locations s ON s.zip_prefix = seller_zip_code_prefix
WHERE order_status = 'delivered'
