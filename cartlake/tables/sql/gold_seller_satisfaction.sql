-- uses: silver_orders_enriched
-- Scores are counted in units of 1 / lcm(1..20), which makes means such as 13/3 whole numbers.
SELECT
    seller_id,
    seller_state,
    round(sum((review_score * 232792560)::BIGINT) * 100 / (count(*) * 232792560))::BIGINT / 100
        AS note_moyenne,
    count(*) AS nb_avis,
    count(DISTINCT order_id) AS nb_commandes
FROM order_items
JOIN silver_orders_enriched USING (order_id)
LEFT JOIN sellers USING (seller_id)
WHERE review_score IS NOT NULL
GROUP BY seller_id, seller_state
