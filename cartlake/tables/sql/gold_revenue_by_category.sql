-- uses: silver_orders_enriched, silver_products_translated
SELECT
    product_category_name_english,
    sum(price)::DOUBLE AS total_ca,
    count(order_item_id) AS nb_produits_vendus
FROM order_items
JOIN silver_orders_enriched USING (order_id)
JOIN silver_products_translated USING (product_id)
WHERE order_status = 'delivered' AND product_category_name_english IS NOT NULL
GROUP BY product_category_name_english
