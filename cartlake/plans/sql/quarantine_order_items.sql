-- uses: dated_items
SELECT *
FROM (
    SELECT
        * EXCLUDE (deadline),
        concat_ws(
            ',',
            if(order_id IN (SELECT order_id FROM shop_orders), NULL, 'missing_order'),
            if(product_id IN (SELECT product_id FROM products), NULL, 'missing_product'),
            if(seller_id IN (SELECT seller_id FROM sellers), NULL, 'missing_seller'),
            if(shipping_limit_date IS NOT NULL AND deadline IS NULL, 'unreadable_date', NULL)
        ) AS reasons
    FROM dated_items
)
WHERE reasons <> ''
