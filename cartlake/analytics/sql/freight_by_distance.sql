-- uses: delivered_shipments
SELECT
    (floor(km / 250) * 250)::INTEGER AS band_km,
    count(*) AS n_units,
    avg(km) AS mean_km,
    avg(freight_value) AS mean_freight,
    avg((delivery_delay_days > 0)::INTEGER) AS late_share
FROM delivered_shipments
GROUP BY band_km
