-- uses: sales
SELECT
    grain,
    if(grain = 'total', NULL, s.customer_state) AS customer_state,
    if(grain = 'city', s.customer_city, NULL) AS customer_city,
    sum(payment_value)::DECIMAL(20, 2) AS revenue,
    count(DISTINCT order_id) AS n_orders
FROM (SELECT *, unnest(['city', 'state', 'total']) AS grain FROM sales) s
GROUP BY 1, 2, 3
