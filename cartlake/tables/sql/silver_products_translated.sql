SELECT product_id, product_category_name, product_category_name_english, product_weight_g
FROM products
LEFT JOIN product_category_name_translation USING (product_category_name)
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id
    ORDER BY product_category_name, product_category_name_english, product_weight_g
)
