SELECT *
FROM (
    SELECT
        *,
        CASE
            WHEN order_id IS NULL THEN 'null_order_id'
            WHEN NOT EXISTS (FROM customers c WHERE c.customer_id = o.customer_id)
                THEN 'missing_customer'
            WHEN list_bool_or([
                try_strptime(
                    regexp_extract(text, '^\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?'),
                    '%Y-%m-%d %H:%M:%S'
                ) IS NULL
                FOR text IN [
                    order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                    order_delivered_customer_date, order_estimated_delivery_date
                ]
                IF text IS NOT NULL
            ]) THEN 'unreadable_date'
        END AS reason
    FROM shop_orders o
)
WHERE reason IS NOT NULL
