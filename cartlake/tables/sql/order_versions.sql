-- uses: dated_orders
-- Every order row with its rank among the versions of its order; equal rows share a rank.
SELECT
    *,
    (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INTEGER
        AS delivery_delay_days,
    dense_rank() OVER (
        PARTITION BY order_id
        ORDER BY
            list_count([
                order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                order_delivered_customer_date, order_estimated_delivery_date
            ]) DESC,
            customer_id, order_status,
            order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
            order_delivered_customer_date, order_estimated_delivery_date
    ) AS version_rank
FROM dated_orders
WHERE order_id IS NOT NULL
