-- Every source order row with its five dates parsed.
SELECT
    order_id,
    customer_id,
    order_status,
    try_strptime(
        regexp_extract(
            COLUMNS(* EXCLUDE (order_id, customer_id, order_status)),
            '^\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?'
        ),
        '%Y-%m-%d %H:%M:%S'
    )
FROM shop_orders
