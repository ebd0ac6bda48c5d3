SELECT
    term,
    count(*) AS n_reviews,
    count(*) FILTER (review_score <= 2) AS n_low,
    avg(review_score) AS mean_score
FROM (
    SELECT
        review_score,
        unnest(list_distinct(
            regexp_extract_all(lower(nfc_normalize(review_comment_message)), '\pL+')
        )) AS term
    FROM (SELECT DISTINCT * FROM order_reviews WHERE review_score BETWEEN 1 AND 5)
)
WHERE length(term) >= 3
GROUP BY term
HAVING count(*) >= 5
