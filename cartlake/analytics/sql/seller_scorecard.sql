-- uses: dated_items, orders_current, reviews_per_order
SELECT
    seller_id,
    coalesce(sum(price) FILTER (order_status = 'delivered'), 0)::DECIMAL(20, 2) AS revenue,
    count(DISTINCT order_id) AS n_orders,
    count(DISTINCT order_id) FILTER (order_status = 'canceled') AS n_canceled,
    count(DISTINCT order_id) FILTER (order_delivered_carrier_date > deadline) AS n_late_handover,
    count(DISTINCT order_id) FILTER (delivery_delay_days > 0) AS n_late_delivery,
    avg(review_score) FILTER (unit_no = 1) AS mean_score
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, seller_id) AS unit_no FROM dated_items)
JOIN orders_current USING (order_id)
LEFT JOIN reviews_per_order USING (order_id)
WHERE seller_id IS NOT NULL
GROUP BY seller_id
