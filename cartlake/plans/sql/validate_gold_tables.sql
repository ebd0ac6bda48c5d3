-- uses: aggregate_gold
SELECT table_name, count(n) AS n_rows, count(n) > 0 AS ok
FROM unnest([
    'ca_par_region', 'ca_par_categorie', 'delai_livraison_moyen', 'score_satisfaction_par_vendeur'
]) names(table_name)
LEFT JOIN aggregate_gold USING (table_name)
GROUP BY table_name
