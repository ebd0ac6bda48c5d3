SELECT
    *,
    first_value(customer_city) OVER (
        PARTITION BY customer_state, city_key ORDER BY n_rows DESC, customer_city
    ) AS canonical_city
FROM (
    SELECT
        customer_state,
        customer_city,
        count(*) AS n_rows,
        trim(regexp_replace(lower(strip_accents(customer_city)), ' +', ' ', 'g'), ' ') AS city_key
    FROM customers
    WHERE customer_state IS NOT NULL AND customer_city IS NOT NULL
    GROUP BY customer_state, customer_city
)
