-- uses: silver_orders_enriched
SELECT * FROM silver_orders_enriched WHERE order_status = 'delivered' AND payment_value IS NOT NULL
