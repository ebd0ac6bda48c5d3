WITH links(table_name, column_name, used, known) AS (
    SELECT 'shop_orders', 'customer_id',
        ARRAY(SELECT customer_id FROM shop_orders),
        ARRAY(SELECT customer_id FROM customers)
    UNION ALL
    SELECT 'order_items', 'order_id',
        ARRAY(SELECT order_id FROM order_items),
        ARRAY(SELECT order_id FROM shop_orders)
    UNION ALL
    SELECT 'order_payments', 'order_id',
        ARRAY(SELECT order_id FROM order_payments),
        ARRAY(SELECT order_id FROM shop_orders)
    UNION ALL
    SELECT 'order_reviews', 'order_id',
        ARRAY(SELECT order_id FROM order_reviews),
        ARRAY(SELECT order_id FROM shop_orders)
    UNION ALL
    SELECT 'order_items', 'product_id',
        ARRAY(SELECT product_id FROM order_items),
        ARRAY(SELECT product_id FROM products)
    UNION ALL
    SELECT 'order_items', 'seller_id',
        ARRAY(SELECT seller_id FROM order_items),
        ARRAY(SELECT seller_id FROM sellers)
    UNION ALL
    SELECT 'products', 'product_category_name',
        ARRAY(SELECT product_category_name FROM products),
        ARRAY(SELECT product_category_name FROM product_category_name_translation)
    UNION ALL
    SELECT 'customers', 'customer_zip_code_prefix',
        ARRAY(SELECT customer_zip_code_prefix FROM customers),
        ARRAY(SELECT geolocation_zip_code_prefix FROM geolocation)
    UNION ALL
    SELECT 'sellers', 'seller_zip_code_prefix',
        ARRAY(SELECT seller_zip_code_prefix FROM sellers),
        ARRAY(SELECT geolocation_zip_code_prefix FROM geolocation)
), orphans AS (
    FROM (SELECT table_name, column_name, unnest(used) AS value FROM links)
    ANTI JOIN (SELECT table_name, column_name, unnest(known) AS value FROM links)
        USING (table_name, column_name, value)
)
SELECT
    table_name,
    column_name,
    n_rows,
    n_null,
    count(value) AS n_orphans,
    count(DISTINCT value) AS n_orphan_values
FROM (
    SELECT table_name, column_name, len(used) AS n_rows, len(used) - list_count(used) AS n_null
    FROM links
)
LEFT JOIN orphans USING (table_name, column_name)
GROUP BY ALL
