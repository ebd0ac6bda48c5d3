-- uses: orders_current
WITH active AS (
    SELECT DISTINCT seller_id, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month
    FROM order_items
    JOIN orders_current USING (order_id)
    WHERE seller_id IS NOT NULL AND purchase_month IS NOT NULL
),
moves AS (
    SELECT seller_id, purchase_month, this.sold AS sells, before.sold, first_month
    FROM (SELECT *, true AS sold FROM active) this
    FULL JOIN (
        SELECT seller_id, (purchase_month + INTERVAL 1 MONTH)::DATE AS purchase_month, true AS sold
        FROM active
    ) before USING (seller_id, purchase_month)
    JOIN (SELECT seller_id, min(purchase_month) AS first_month FROM active GROUP BY ALL)
        USING (seller_id)
),
months AS (
    SELECT unnest(generate_series(min(purchase_month), max(purchase_month), INTERVAL 1 MONTH))::DATE
        AS purchase_month
    FROM active
)
SELECT
    purchase_month,
    count(sells) AS n_active,
    count(*) FILTER (purchase_month = first_month) AS n_new,
    count(*) FILTER (sells AND sold) AS n_retained,
    count(*) FILTER (sold IS NULL AND purchase_month > first_month) AS n_returned,
    count(*) FILTER (sold AND sells IS NULL) AS n_lapsed
FROM months
LEFT JOIN moves USING (purchase_month)
GROUP BY purchase_month
