-- uses: orders_current
SELECT
    seller_id,
    sum(price)::DECIMAL(20, 2) AS revenue,
    row_number() OVER ranking AS rank_no,
    sum(sum(price)) OVER ranking / sum(sum(price)) OVER () AS cumulative_share
FROM order_items
JOIN orders_current USING (order_id)
WHERE seller_id IS NOT NULL AND price > 0 AND order_status = 'delivered'
GROUP BY seller_id
WINDOW ranking AS (ORDER BY sum(price) DESC, seller_id)
