-- uses: orders_current, payments_per_order, order_line_facts
WITH bills AS (
    SELECT order_id, category, sum(charge) AS billed
    FROM (SELECT *, coalesce(price, 0) + coalesce(freight_value, 0) AS charge FROM order_line_facts)
    WHERE charge > 0
    GROUP BY ALL
),
parts AS (
    SELECT
        order_id, category, billed,
        (payment_value * 100)::HUGEINT AS cents,
        (coalesce(billed, 1) * 100)::HUGEINT AS part
    FROM orders_current
    JOIN payments_per_order USING (order_id)
    LEFT JOIN bills USING (order_id)
    WHERE order_status = 'delivered' AND payment_value IS NOT NULL
),
running AS (
    SELECT
        *,
        sum(part) OVER (PARTITION BY order_id ORDER BY category NULLS FIRST) AS so_far,
        sum(part) OVER (PARTITION BY order_id) AS whole
    FROM parts
)
SELECT
    category,
    count(*) AS n_orders,
    coalesce(sum(billed), 0)::DECIMAL(20, 2) AS billed,
    (sum(cents * so_far // whole - cents * (so_far - part) // whole)::BIGINT * 0.01)::DECIMAL(20, 2)
        AS paid
FROM running
GROUP BY category
