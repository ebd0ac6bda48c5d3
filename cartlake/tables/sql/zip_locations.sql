SELECT zip_prefix, count(*) AS n_points, median(north::DOUBLE) AS lat, median(east::DOUBLE) AS lng
FROM (
    SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM geolocation
) points(zip_prefix, north, east)
WHERE zip_prefix IS NOT NULL AND abs(north) <= 90 AND abs(east) <= 180
GROUP BY zip_prefix
