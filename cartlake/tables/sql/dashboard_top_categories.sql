-- uses: gold_revenue_by_category
SELECT
    row_number() OVER (ORDER BY total_ca DESC NULLS LAST, product_category_name_english) AS rank_no,
    *
FROM gold_revenue_by_category
QUALIFY rank_no <= 10
