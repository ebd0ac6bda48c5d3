"""Registry of read-only reports. Each takes `(spark, source_dir)` and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartlake.analytics import (
    baskets,
    buyers,
    delivery,
    estimates,
    geography,
    revenue,
    reviews,
    sellers,
)
from cartlake.models import (
    arrival,
    categories,
    comments,
    demand,
    freight,
    recommend,
    segments,
)
from cartlake.quality import drift, gates, keys, prices, profile, reconcile, spellings
from cartlake.tables import addresses, dashboard, entities, gold, places, silver

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    report.__name__: report
    for report in (
        silver.orders_clean,
        silver.payments_per_order,
        silver.reviews_per_order,
        silver.silver_orders_enriched,
        silver.silver_products_translated,
        entities.orders_current,
        addresses.buyer_address_history,
        places.zip_locations,
        gold.gold_revenue_by_region,
        gold.gold_revenue_by_category,
        gold.gold_delivery_delay,
        gold.gold_seller_satisfaction,
        dashboard.dashboard_kpi_overview,
        dashboard.dashboard_revenue_by_region,
        dashboard.dashboard_top_categories,
        dashboard.dashboard_delay_by_region,
        dashboard.dashboard_top_sellers,
        gates.check_source_tables,
        keys.quality_duplicate_keys,
        keys.quality_foreign_keys,
        profile.quality_column_profile,
        profile.quality_order_dates,
        drift.quality_monthly_drift,
        spellings.order_status_spellings,
        spellings.city_name_spellings,
        prices.price_outliers,
        reconcile.reconcile_payments_with_items,
        reconcile.reconcile_gold_revenue,
        reconcile.untranslated_category_revenue,
        revenue.monthly_revenue_by_region,
        revenue.revenue_rollup_state_city,
        revenue.daily_revenue_trend,
        revenue.top_products_per_category,
        revenue.paid_revenue_by_category,
        revenue.payment_mix_by_month,
        delivery.delivery_stage_durations,
        delivery.delivery_time_curve,
        delivery.order_funnel_by_month,
        delivery.review_score_by_delay,
        delivery.open_orders_by_day,
        delivery.shipping_lanes,
        geography.freight_by_distance,
        geography.seller_coverage_by_zip,
        geography.warehouse_locations,
        sellers.seller_scorecard,
        sellers.seller_revenue_concentration,
        sellers.seller_activity_by_month,
        sellers.seller_trailing_score,
        sellers.seller_adjusted_score,
        buyers.buyer_rfm_scores,
        buyers.buyer_cohort_retention,
        buyers.repurchase_by_first_delivery,
        baskets.products_bought_together,
        baskets.product_copurchase_groups,
        baskets.product_basket_rank,
        baskets.frequent_category_sets,
        reviews.review_terms_by_score,
        estimates.approx_distinct_buyers,
        estimates.approx_order_percentiles,
        estimates.approx_heavy_sellers_products,
        arrival.predict_late_delivery,
        arrival.predict_delivery_days,
        comments.predict_low_review_from_text,
        comments.review_complaint_topics,
        categories.predict_product_category,
        freight.freight_cost_model,
        demand.forecast_category_demand,
        recommend.recommend_products,
        segments.buyer_segments,
    )
}
