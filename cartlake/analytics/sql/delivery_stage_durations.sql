-- uses: orders_current, customer_profiles
SELECT
    customer_state,
    stage,
    count(*) AS n_orders,
    avg(seconds / 3600) AS mean_hours,
    quantile_cont(seconds / 3600, 0.5) AS p50_hours,
    quantile_cont(seconds / 3600, 0.9) AS p90_hours
FROM (
    SELECT
        customer_state,
        unnest(['approval', 'handling', 'transit']) AS stage,
        unnest([
            date_diff('second', order_purchase_timestamp, order_approved_at),
            date_diff('second', order_approved_at, order_delivered_carrier_date),
            date_diff('second', order_delivered_carrier_date, order_delivered_customer_date)
        ]) AS seconds
    FROM orders_current
    LEFT JOIN customer_profiles USING (customer_id)
    WHERE order_status = 'delivered'
)
WHERE seconds >= 0
GROUP BY customer_state, stage
