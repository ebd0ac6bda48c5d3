-- uses: dated_orders
WITH readable(column_name, moment, predecessor) AS (
    SELECT 'order_purchase_timestamp', order_purchase_timestamp,
        NULL
    FROM dated_orders
    UNION ALL
    SELECT 'order_approved_at', order_approved_at,
        order_purchase_timestamp
    FROM dated_orders
    UNION ALL
    SELECT 'order_delivered_carrier_date', order_delivered_carrier_date,
        order_approved_at
    FROM dated_orders
    UNION ALL
    SELECT 'order_delivered_customer_date', order_delivered_customer_date,
        order_delivered_carrier_date
    FROM dated_orders
    UNION ALL
    SELECT 'order_estimated_delivery_date', order_estimated_delivery_date,
        order_purchase_timestamp
    FROM dated_orders
), present AS (
    UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS('(timestamp|_at|date)$')) FROM shop_orders)
    ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_present
)
SELECT
    column_name,
    n_rows - n_present AS n_null,
    n_present - count(moment) AS n_unreadable,
    count(moment) AS n_readable,
    min(moment) AS earliest,
    max(moment) AS latest,
    count(*) FILTER (moment < predecessor) AS n_out_of_sequence
FROM present
LEFT JOIN readable USING (column_name)
GROUP BY column_name, n_rows, n_present
