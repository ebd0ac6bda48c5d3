-- uses: order_products
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM order_products
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS n_both,
    a.n AS n_a,
    b.n AS n_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM order_products) / (a.n * b.n) AS lift
FROM counted a
JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING count(*) >= 2
