-- uses: orders_current, customer_profiles
WITH cells(order_id, column_name, value) AS (
    SELECT order_id, 'order_status', order_status FROM orders_current
    UNION ALL
    SELECT order_id, 'customer_state', customer_state
    FROM orders_current
    LEFT JOIN customer_profiles USING (customer_id)
    UNION ALL
    SELECT order_id, 'payment_type', payment_type FROM order_payments
    UNION ALL
    SELECT order_id, 'payment_installments', payment_installments::VARCHAR FROM order_payments
    UNION ALL
    SELECT order_id, 'review_score', review_score::VARCHAR FROM order_reviews
),
shares AS (
    SELECT
        column_name,
        date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
        value,
        count(*) AS n,
        n / sum(n) OVER (PARTITION BY column_name, purchase_month) AS share
    FROM cells
    JOIN orders_current USING (order_id)
    WHERE purchase_month IS NOT NULL
    GROUP BY column_name, purchase_month, value
),
shifts AS (
    SELECT
        coalesce(this.column_name, before.column_name) AS column_name,
        coalesce(this.purchase_month, (before.purchase_month + INTERVAL 1 MONTH)::DATE)
            AS purchase_month,
        coalesce(this.value, before.value) AS value,
        this.n,
        before.n AS n_before,
        coalesce(this.share, 0) - coalesce(before.share, 0) AS shift
    FROM shares this
    FULL JOIN shares before
        ON this.column_name = before.column_name
        AND this.purchase_month = before.purchase_month + INTERVAL 1 MONTH
        AND this.value IS NOT DISTINCT FROM before.value
)
SELECT
    column_name,
    purchase_month,
    sum(n)::BIGINT AS n_rows,
    sum(abs(shift)) / 2 AS drift,
    first(value ORDER BY round(shift, 12) DESC, value) AS rising_value,
    max(shift) AS rise
FROM shifts
GROUP BY column_name, purchase_month
HAVING count(n) > 0 AND count(n_before) > 0
