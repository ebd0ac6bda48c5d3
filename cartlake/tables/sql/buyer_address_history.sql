-- uses: orders_current
WITH records AS (
    SELECT DISTINCT ON (customer_id) *
    FROM customers
    WHERE customer_unique_id IS NOT NULL AND customer_zip_code_prefix IS NOT NULL
    ORDER BY ALL
),
daily AS (
    SELECT records.*, order_purchase_timestamp::DATE AS valid_from
    FROM orders_current
    JOIN records USING (customer_id)
    WHERE valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_unique_id, valid_from ORDER BY order_purchase_timestamp DESC, order_id
    ) = 1
),
moves AS (
    FROM daily
    QUALIFY customer_zip_code_prefix IS DISTINCT FROM
        lag(customer_zip_code_prefix) OVER (PARTITION BY customer_unique_id ORDER BY valid_from)
)
SELECT
    customer_unique_id,
    (row_number() OVER timeline)::INTEGER AS version_no,
    customer_zip_code_prefix, customer_city, customer_state,
    valid_from,
    lead(valid_from) OVER timeline AS valid_to
FROM moves
WINDOW timeline AS (PARTITION BY customer_unique_id ORDER BY valid_from)
