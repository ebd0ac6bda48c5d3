-- uses: order_line_facts
SELECT
    seller_state,
    customer_state,
    count(*) AS n_units,
    count(DISTINCT order_id) AS n_orders,
    coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue,
    coalesce(sum(freight_value), 0)::DECIMAL(20, 2) AS freight,
    count(DISTINCT order_id) FILTER (delivery_delay_days > 0)
        / nullif(count(DISTINCT order_id) FILTER (delivery_delay_days IS NOT NULL), 0) AS late_share
FROM order_line_facts
WHERE order_status = 'delivered'
GROUP BY seller_state, customer_state
