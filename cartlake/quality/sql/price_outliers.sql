SELECT order_id, order_item_id, product_id, seller_id, price, median_cents / 100 AS median_price
FROM order_items
JOIN (
    SELECT product_id, median((price * 100)::BIGINT) AS median_cents
    FROM order_items
    GROUP BY product_id
    HAVING count(price) >= 5
) USING (product_id)
WHERE median_cents > 0 AND (price * 100 > 3 * median_cents OR price * 300 < median_cents)
