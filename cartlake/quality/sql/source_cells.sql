-- Every cell of the nine source tables as text. A null cell with `is_row` false stands in for each
-- column, so that an empty table is listed too.
WITH records(table_name, cells) AS (
    SELECT 'shop_orders', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders)
    UNION ALL
    SELECT 'order_items', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_items)
    UNION ALL
    SELECT 'order_payments', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_payments)
    UNION ALL
    SELECT 'order_reviews', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_reviews)
    UNION ALL
    SELECT 'customers', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customers)
    UNION ALL
    SELECT 'sellers', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sellers)
    UNION ALL
    SELECT 'products', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
    UNION ALL
    SELECT 'geolocation', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM geolocation)
    UNION ALL
    SELECT 'product_category_name_translation', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM product_category_name_translation)
), headers(table_name, names, types) AS (
    SELECT 'shop_orders', list(column_name), list(column_type)
    FROM (DESCRIBE shop_orders)
    UNION ALL
    SELECT 'order_items', list(column_name), list(column_type)
    FROM (DESCRIBE order_items)
    UNION ALL
    SELECT 'order_payments', list(column_name), list(column_type)
    FROM (DESCRIBE order_payments)
    UNION ALL
    SELECT 'order_reviews', list(column_name), list(column_type)
    FROM (DESCRIBE order_reviews)
    UNION ALL
    SELECT 'customers', list(column_name), list(column_type)
    FROM (DESCRIBE customers)
    UNION ALL
    SELECT 'sellers', list(column_name), list(column_type)
    FROM (DESCRIBE sellers)
    UNION ALL
    SELECT 'products', list(column_name), list(column_type)
    FROM (DESCRIBE products)
    UNION ALL
    SELECT 'geolocation', list(column_name), list(column_type)
    FROM (DESCRIBE geolocation)
    UNION ALL
    SELECT 'product_category_name_translation', list(column_name), list(column_type)
    FROM (DESCRIBE product_category_name_translation)
)
SELECT * EXCLUDE (names), column_name = names[1] AS is_key
FROM (
    SELECT
        table_name,
        names,
        cells IS NOT NULL AS is_row,
        unnest(names) AS column_name,
        unnest(types) AS sql_type,
        unnest(cells) AS value
    FROM headers
    LEFT JOIN records USING (table_name)
)
