-- uses: orders_current, customer_profiles
WITH journeys AS (
    SELECT
        customer_state,
        order_purchase_timestamp::DATE AS bought,
        order_delivered_customer_date::DATE AS arrived
    FROM orders_current
    LEFT JOIN customer_profiles USING (customer_id)
    WHERE bought IS NOT NULL
        AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
        AND (arrived >= bought OR arrived IS NULL AND order_status IS DISTINCT FROM 'delivered')
),
timed AS (
    SELECT *, (coalesce(arrived, max(greatest(bought, arrived)) OVER ()) - bought)::INTEGER AS days
    FROM journeys
),
steps AS (
    SELECT DISTINCT
        customer_state,
        days,
        count(arrived) OVER (PARTITION BY customer_state, days) AS n_delivered,
        count(*) OVER (PARTITION BY customer_state ORDER BY days DESC) AS n_waiting
    FROM timed
)
SELECT
    *,
    1 - product(1 - n_delivered / n_waiting) OVER (PARTITION BY customer_state ORDER BY days)
        AS delivered_share
FROM steps
WHERE n_delivered > 0
