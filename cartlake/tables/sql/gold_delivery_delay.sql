-- uses: silver_orders_enriched
SELECT
    customer_state,
    round(sum(delivery_delay_days) * 100 / count(*))::BIGINT / 100 AS delai_moyen_jours,
    count(DISTINCT order_id) AS nb_commandes_livrees
FROM silver_orders_enriched
WHERE order_status = 'delivered' AND delivery_delay_days IS NOT NULL
GROUP BY customer_state
