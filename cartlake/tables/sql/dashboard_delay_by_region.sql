-- uses: gold_delivery_delay
SELECT row_number() OVER (ORDER BY delai_moyen_jours, customer_state NULLS LAST) AS rank_no, *
FROM gold_delivery_delay
