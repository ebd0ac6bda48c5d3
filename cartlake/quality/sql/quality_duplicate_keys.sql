-- uses: check_source_tables
WITH per_key(table_name, id, n, n_variants) AS (
    SELECT 'shop_orders', order_id, count(*), count(DISTINCT t) FROM shop_orders t GROUP BY 2
    UNION ALL
    SELECT 'customers', customer_id, count(*), count(DISTINCT t) FROM customers t GROUP BY 2
    UNION ALL
    SELECT 'sellers', seller_id, count(*), count(DISTINCT t) FROM sellers t GROUP BY 2
    UNION ALL
    SELECT 'products', product_id, count(*), count(DISTINCT t) FROM products t GROUP BY 2
    UNION ALL
    SELECT 'product_category_name_translation', product_category_name, count(*), count(DISTINCT t)
    FROM product_category_name_translation t GROUP BY 2
)
SELECT
    table_name,
    n_rows,
    coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS n_null_keys,
    count(id) FILTER (n > 1) AS n_repeated_keys,
    coalesce(sum(n - 1) FILTER (id IS NOT NULL), 0)::BIGINT AS n_surplus_rows,
    count(id) FILTER (n_variants > 1) AS n_conflicting_keys
FROM check_source_tables
LEFT JOIN per_key USING (table_name)
WHERE table_name IN (
    'shop_orders', 'customers', 'sellers', 'products', 'product_category_name_translation'
)
GROUP BY table_name, n_rows
