-- uses: seller_profiles, zip_locations
-- Half a degree of latitude is more than 50 km.
SELECT zip_prefix, count(*) FILTER (km <= 50) AS n_sellers, min(km) FILTER (km <= 50) AS nearest_km
FROM (
    SELECT
        c.zip_prefix,
        2 * 6371 * asin(sqrt(
            sin(radians(c.lat - s.lat) / 2) ** 2
            + cos(radians(s.lat)) * cos(radians(c.lat)) * sin(radians(c.lng - s.lng) / 2) ** 2
        )) AS km
    FROM zip_locations c
    LEFT JOIN (
        FROM seller_profiles
        JOIN zip_locations ON zip_prefix = seller_zip_code_prefix
        WHERE seller_id IS NOT NULL
    ) s ON s.lat BETWEEN c.lat - 0.5 AND c.lat + 0.5
    WHERE c.zip_prefix IN (SELECT customer_zip_code_prefix FROM customers)
)
GROUP BY zip_prefix
