-- uses: orders_current, silver_products_translated
SELECT
    CASE
        WHEN p.product_id IS NULL THEN 'unknown_product'
        WHEN product_category_name IS NULL THEN 'no_category'
        ELSE 'no_translation'
    END AS cause,
    product_category_name,
    count(*) AS n_units,
    count(DISTINCT i.product_id) AS n_products,
    coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
FROM order_items i
JOIN orders_current USING (order_id)
LEFT JOIN silver_products_translated p ON p.product_id = i.product_id
WHERE order_status = 'delivered' AND product_category_name_english IS NULL
GROUP BY cause, product_category_name
