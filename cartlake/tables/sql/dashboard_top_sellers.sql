-- uses: gold_seller_satisfaction
SELECT
    row_number() OVER (
        ORDER BY note_moyenne DESC, nb_avis DESC, seller_id NULLS LAST, seller_state NULLS LAST
    ) AS rank_no,
    *
FROM gold_seller_satisfaction
QUALIFY rank_no <= 10
