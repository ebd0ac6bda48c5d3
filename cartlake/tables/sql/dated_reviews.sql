SELECT
    *,
    try_strptime(
        regexp_extract(review_answer_timestamp, '^\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?'),
        '%Y-%m-%d %H:%M:%S'
    ) AS answered_at
FROM order_reviews
