-- uses: order_versions
SELECT DISTINCT * EXCLUDE (version_rank) FROM order_versions WHERE version_rank = 1
