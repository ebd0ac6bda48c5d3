-- uses: delivered_shipments, silver_products_translated
-- Each rate is a simple regression on what the other variable leaves unexplained (Frisch-Waugh).
WITH units AS (
    SELECT freight_value::DOUBLE AS fee, product_weight_g::DOUBLE / 1000 AS w, km / 100 AS d
    FROM delivered_shipments
    JOIN silver_products_translated USING (product_id)
    WHERE km IS NOT NULL AND freight_value > 0 AND product_weight_g > 0
), partialled AS (
    SELECT
        *,
        w - d * regr_slope(w, d) OVER () AS own_w,
        d - w * regr_slope(d, w) OVER () AS own_d
    FROM units
    QUALIFY 1 - corr(w, d) OVER () ** 2 BETWEEN 1e-12 AND 1
), rates AS (
    SELECT *, regr_slope(fee, own_w) OVER () AS b, regr_slope(fee, own_d) OVER () AS c
    FROM partialled
)
SELECT
    (SELECT count(*) FROM units) AS n_units,
    avg(fee - b * w - c * d) AS base_fee,
    max(b) AS per_kg,
    max(c) AS per_100_km,
    stddev_pop(fee - b * w - c * d) AS rmse
FROM rates
