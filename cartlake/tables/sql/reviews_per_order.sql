-- uses: dated_reviews
SELECT
    order_id,
    count(*) AS n_reviews,
    avg(r.review_score) AS review_score,
    first(r.review_score ORDER BY answered_at DESC NULLS LAST, r.review_score)
        FILTER (r.review_score IS NOT NULL) AS latest_score
FROM dated_reviews r
WHERE order_id IS NOT NULL
GROUP BY order_id
