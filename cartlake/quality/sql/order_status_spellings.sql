SELECT
    status,
    count(*) AS n_rows,
    count(DISTINCT order_id) AS n_orders,
    count(DISTINCT order_status) AS n_spellings,
    count(order_status) FILTER (order_status IS DISTINCT FROM status) AS n_rows_changed
FROM (SELECT *, nullif(lower(trim(order_status, ' ')), '') AS status FROM shop_orders)
GROUP BY status
