SELECT table_name, n_rows, n_rows > 0 AS ok
FROM (
    SELECT 'shop_orders', count(*) FROM shop_orders
    UNION ALL
    SELECT 'order_items', count(*) FROM order_items
    UNION ALL
    SELECT 'order_payments', count(*) FROM order_payments
    UNION ALL
    SELECT 'order_reviews', count(*) FROM order_reviews
    UNION ALL
    SELECT 'customers', count(*) FROM customers
    UNION ALL
    SELECT 'sellers', count(*) FROM sellers
    UNION ALL
    SELECT 'products', count(*) FROM products
    UNION ALL
    SELECT 'geolocation', count(*) FROM geolocation
    UNION ALL
    SELECT 'product_category_name_translation', count(*) FROM product_category_name_translation
) counts(table_name, n_rows)
