-- uses: buyer_orders
WITH firsts AS (
    SELECT
        customer_unique_id, order_id,
        delivery_delay_days AS delay,
        order_delivered_customer_date::DATE AS arrived
    FROM buyer_orders
    JOIN orders_current USING (order_id)
    QUALIFY row_number() OVER (
        PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id
    ) = 1
),
judged AS (
    SELECT
        delay,
        EXISTS (
            FROM buyer_orders later
            WHERE later.customer_unique_id = firsts.customer_unique_id
                AND later.order_id <> firsts.order_id
                AND later.bought BETWEEN arrived + 1 AND arrived + 90
        ) AS came_back
    FROM firsts
    WHERE delay IS NOT NULL AND arrived + 90 <= (SELECT max(bought) FROM buyer_orders)
)
SELECT
    CASE
        WHEN delay < 0 THEN 'early'
        WHEN delay = 0 THEN 'on_time'
        WHEN delay <= 3 THEN 'late_1_3'
        WHEN delay <= 7 THEN 'late_4_7'
        ELSE 'late_8_plus'
    END AS delay_band,
    count(*) AS n_buyers,
    count(*) FILTER (came_back) AS n_came_back,
    avg(came_back::INTEGER) AS repurchase_rate
FROM judged
GROUP BY delay_band
