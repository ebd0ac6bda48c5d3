-- uses: order_line_facts
SELECT
    category,
    row_number() OVER (PARTITION BY category ORDER BY sum(price) DESC, product_id) AS rank_no,
    product_id,
    sum(price)::DECIMAL(20, 2) AS revenue,
    count(*) AS n_units,
    sum(price) / nullif(sum(sum(price)) OVER (PARTITION BY category), 0) AS revenue_share
FROM order_line_facts
WHERE order_status = 'delivered' AND category IS NOT NULL AND price IS NOT NULL
GROUP BY category, product_id
QUALIFY rank_no <= 10
