-- uses: dated_reviews
SELECT DISTINCT
    seller_id,
    answered_at::DATE AS answer_day,
    count(*) OVER (PARTITION BY seller_id, answered_at::DATE) AS n_reviews,
    count(*) OVER recent AS n_reviews_90d,
    avg(review_score) OVER recent AS mean_score_90d
FROM dated_reviews
JOIN (SELECT DISTINCT order_id, seller_id FROM order_items) USING (order_id)
WHERE review_score BETWEEN 1 AND 5 AND answered_at IS NOT NULL AND seller_id IS NOT NULL
WINDOW recent AS (
    PARTITION BY seller_id ORDER BY answered_at::DATE RANGE INTERVAL 89 DAYS PRECEDING
)
