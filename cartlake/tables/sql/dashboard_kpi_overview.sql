-- uses: gold_revenue_by_region, gold_revenue_by_category
-- uses: gold_delivery_delay, gold_seller_satisfaction
SELECT
    coalesce(sum((r.total_ca * 100)::BIGINT), 0) / 100 AS total_ca,
    coalesce(sum(r.nb_commandes), 0)::BIGINT AS nb_commandes,
    coalesce(round(sum((r.total_ca * 100)::BIGINT) / sum(r.nb_commandes)) / 100, 0) AS ca_moyen,
    (SELECT coalesce(round(avg((delai_moyen_jours * 100)::BIGINT)) / 100, 0)
     FROM gold_delivery_delay) AS delai_moyen,
    (SELECT coalesce(round(avg((s.note_moyenne * 100)::BIGINT)) / 100, 0)
     FROM gold_seller_satisfaction s) AS note_moyenne,
    coalesce(first(customer_state ORDER BY r.total_ca DESC, customer_state), 'N/A')
        AS meilleure_region,
    (SELECT coalesce(first(name ORDER BY revenue DESC NULLS LAST, name), 'N/A')
     FROM gold_revenue_by_category c(name, revenue)) AS meilleure_categorie
FROM gold_revenue_by_region r
