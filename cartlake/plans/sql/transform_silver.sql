-- uses: silver_orders_enriched, silver_products_translated
SELECT
    'orders_enriched' AS table_name,
    unnest(['rows', 'without_payment', 'without_review']) AS metric,
    unnest([count(*), count(*) - count(payment_value), count(*) - count(review_score)]) AS n
FROM silver_orders_enriched
UNION ALL
SELECT
    'products_translated',
    unnest(['rows', 'without_english_category']),
    unnest([count(*), count(*) - count(product_category_name_english)])
FROM silver_products_translated
