-- uses: orders_current, reviews_per_order
SELECT
    CASE
        WHEN delivery_delay_days >= 8 THEN 'late_8_plus'
        WHEN delivery_delay_days >= 4 THEN 'late_4_7'
        WHEN delivery_delay_days >= 1 THEN 'late_1_3'
        WHEN delivery_delay_days = 0 THEN 'on_time'
        ELSE 'early'
    END AS delay_band,
    count(*) AS n_orders,
    count(review_score) AS n_reviewed,
    avg(review_score) AS mean_score,
    avg((review_score <= 2)::INTEGER) AS low_share
FROM orders_current
LEFT JOIN reviews_per_order USING (order_id)
WHERE order_status = 'delivered' AND delivery_delay_days IS NOT NULL
GROUP BY delay_band
