-- uses: gold_revenue_by_region, gold_revenue_by_category
-- uses: gold_delivery_delay, gold_seller_satisfaction
SELECT *
FROM (
    SELECT 'ca_par_region', customer_state, NULL, total_ca, ca_moyen, nb_commandes
    FROM gold_revenue_by_region
    UNION ALL
    SELECT
        'ca_par_categorie', product_category_name_english, NULL, total_ca, NULL, nb_produits_vendus
    FROM gold_revenue_by_category
    UNION ALL
    SELECT
        'delai_livraison_moyen', customer_state, NULL, NULL, delai_moyen_jours, nb_commandes_livrees
    FROM gold_delivery_delay
    UNION ALL
    SELECT 'score_satisfaction_par_vendeur', seller_id, seller_state, NULL, note_moyenne, nb_avis
    FROM gold_seller_satisfaction
) gold(table_name, group_key, seller_state, total_ca, mean_value, n)
