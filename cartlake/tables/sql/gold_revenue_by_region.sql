-- uses: silver_orders_enriched
SELECT
    customer_state,
    sum(payment_value)::DOUBLE AS total_ca,
    count(DISTINCT order_id) AS nb_commandes,
    round((sum(payment_value) * 100)::BIGINT / count(*)) / 100 AS ca_moyen
FROM silver_orders_enriched
WHERE order_status = 'delivered' AND payment_value IS NOT NULL
GROUP BY customer_state
