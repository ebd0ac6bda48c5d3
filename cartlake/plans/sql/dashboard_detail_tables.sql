-- uses: aggregate_gold
SELECT
    row_number() OVER (
        PARTITION BY table_name
        ORDER BY
            total_ca DESC NULLS LAST,
            if(table_name = 'delai_livraison_moyen', mean_value, 0),
            if(table_name = 'score_satisfaction_par_vendeur', [mean_value, n], []) DESC,
            group_key NULLS LAST,
            seller_state NULLS LAST
    ) AS rank_no,
    *
FROM aggregate_gold
