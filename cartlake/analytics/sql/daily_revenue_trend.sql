-- uses: sales
WITH dated AS (
    SELECT *, order_purchase_timestamp::DATE AS purchase_day FROM sales
), series AS (
    SELECT
        purchase_day,
        coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS revenue,
        count(DISTINCT order_id) AS n_orders
    FROM (
        SELECT unnest(generate_series(min(purchase_day), max(purchase_day), INTERVAL 1 DAY))::DATE
        FROM dated
    ) calendar(purchase_day)
    LEFT JOIN dated USING (purchase_day)
    GROUP BY purchase_day
)
SELECT
    *,
    avg(revenue) OVER (ORDER BY purchase_day ROWS 6 PRECEDING) AS mean_7d,
    row_number() OVER (ORDER BY purchase_day) > 28
        AND revenue * 28 > 2 * sum(revenue) OVER (
            ORDER BY purchase_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
        ) AS is_peak
FROM series
