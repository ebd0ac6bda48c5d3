-- uses: orders_current
WITH live AS (
    SELECT
        order_purchase_timestamp::DATE AS bought,
        order_delivered_customer_date::DATE AS arrived,
        order_estimated_delivery_date::DATE AS promised
    FROM orders_current
    WHERE bought IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
)
SELECT
    calendar_day,
    count(bought) AS n_open,
    count(*) FILTER (promised < calendar_day) AS n_overdue
FROM (
    SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE FROM live
) calendar(calendar_day)
LEFT JOIN live ON bought <= calendar_day AND calendar_day < coalesce(arrived, 'infinity')
GROUP BY calendar_day
