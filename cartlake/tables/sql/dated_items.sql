SELECT
    *,
    try_strptime(
        regexp_extract(shipping_limit_date, '^\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?'),
        '%Y-%m-%d %H:%M:%S'
    ) AS deadline
FROM order_items
