-- uses: silver_products_translated
-- Sets grow one category at a time, and only the frequent ones grow further.
WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_category_name_english AS category
    FROM order_items
    JOIN silver_products_translated USING (product_id)
    WHERE order_id IS NOT NULL AND category IS NOT NULL
), needed AS (
    SELECT greatest(3, ceil(count(DISTINCT order_id) / 500)) FROM members
), held(order_id, categories, last_added, set_size) AS (
    SELECT order_id, category, category, 1 FROM members
    UNION ALL
    SELECT order_id, categories || '|' || category, category, set_size + 1
    FROM held
    JOIN members USING (order_id)
    WHERE category > last_added
    QUALIFY count(*) OVER (PARTITION BY categories, category) >= (FROM needed)
)
SELECT categories, set_size, count(*) AS n_orders FROM held WHERE set_size >= 2 GROUP BY ALL
