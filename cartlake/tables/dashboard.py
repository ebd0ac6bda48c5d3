"""Dashboard KPIs and rankings built from the gold tables.

Stored tables have no row order, so every ranking includes a `rank_no` column. Ties are broken by
name in ascending order, and nulls sort last.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    count,
    desc,
    desc_nulls_last,
    lit,
    min_by,
    row_number,
    when,
)

from cartlake.functions.numbers import sum_money, zero_if_null, rounded_ratio
from cartlake.operators.dedup import nulls_last
from cartlake.operators.ranking import rank_rows, top_n_rows
from cartlake.schemas import (
    CATEGORY_REVENUE,
    DELIVERY_DELAY,
    REGION_REVENUE,
    SELLER_SATISFACTION,
    TOTAL,
)
from cartlake.tables import gold

DEFAULT_TOP_N = 10
TOP_N_RANGE = range(5, 21)


def summarize_kpis(tables: gold.GoldTables) -> DataFrame:
    """Return a single row of KPIs. Metrics from an empty table default to 0 or 'N/A'.

    `ca_moyen` is revenue per order. `delai_moyen` and `note_moyenne` are unweighted means over
    states and sellers, so each state or seller counts equally regardless of size.
    """

    def when_table(table: str, value: Column) -> Column:
        return when(F.col("table_name") == table, value)

    def unweighted_mean(table: str) -> Column:
        means = when_table(table, F.col("mean_value").cast(TOTAL))
        return zero_if_null(rounded_ratio(F.sum(means), count(means)))

    def top_key_by_revenue(table: str) -> Column:
        sort_key = when_table(table, nulls_last("-total_ca", "group_key"))
        return coalesce(min_by("group_key", sort_key), lit("N/A"))

    revenue = sum_money(when_table(REGION_REVENUE, F.col("total_ca").cast(TOTAL)))
    n_orders = zero_if_null(F.sum(when_table(REGION_REVENUE, F.col("n"))))
    return gold.union_gold_tables(tables).agg(
        revenue.cast("double").alias("total_ca"),
        n_orders.alias("nb_commandes"),
        zero_if_null(rounded_ratio(revenue, n_orders)).alias("ca_moyen"),
        unweighted_mean(DELIVERY_DELAY).alias("delai_moyen"),
        unweighted_mean(SELLER_SATISFACTION).alias("note_moyenne"),
        top_key_by_revenue(REGION_REVENUE).alias("meilleure_region"),
        top_key_by_revenue(CATEGORY_REVENUE).alias("meilleure_categorie"),
    )


def rank_regions_by_revenue(regions: DataFrame) -> DataFrame:
    """Rank all states by revenue, highest first."""
    return _rank_states(regions, desc_nulls_last("total_ca"))


def rank_regions_by_delay(delays: DataFrame) -> DataFrame:
    """Rank all states by mean delivery delay, lowest first."""
    return _rank_states(delays, asc_nulls_last("delai_moyen_jours"))


def _rank_states(states: DataFrame, order_by: Column) -> DataFrame:
    """Add `rank_no`. An unpartitioned window is safe because there is only one row per state."""
    window = Window.orderBy(order_by, asc_nulls_last("customer_state"))
    return states.select(row_number().over(window).cast("bigint").alias("rank_no"), "*")


def select_top_categories(categories: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top `n` categories by revenue."""
    order_by = [desc_nulls_last("total_ca"), asc("product_category_name_english")]
    return top_n_rows(categories, order_by, _validate_top_n(n))


def select_top_sellers(sellers: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top `n` sellers by score, breaking ties by most reviewed units."""
    tiebreakers = map(asc_nulls_last, ("seller_id", "seller_state"))
    return top_n_rows(
        sellers,
        [desc("note_moyenne"), desc("nb_avis"), *tiebreakers],
        _validate_top_n(n),
    )


def rank_all_gold_rows(tables: gold.GoldTables) -> DataFrame:
    """Rank the rows within each gold table, using the sort order of its dashboard panel."""
    table = F.col("table_name")
    mean = F.col("mean_value")
    sort_key = (
        when(table == DELIVERY_DELAY, mean)
        .when(table == SELLER_SATISFACTION, -mean)
        .otherwise(-F.col("total_ca"))
    )
    tiebreaker = when(table == SELLER_SATISFACTION, -F.col("n"))
    order_by = [
        asc_nulls_last(col)
        for col in (sort_key, tiebreaker, "group_key", "seller_state")
    ]
    return rank_rows(gold.union_gold_tables(tables), order_by, within=["table_name"])


def build_panels(
    tables: gold.GoldTables, n: int = DEFAULT_TOP_N
) -> dict[str, DataFrame]:
    """Build all dashboard panels, keyed by name."""
    return {
        "kpi_overview": summarize_kpis(tables),
        "revenue_by_region": rank_regions_by_revenue(tables[REGION_REVENUE]),
        "top_categories": select_top_categories(tables[CATEGORY_REVENUE], n),
        "delay_by_region": rank_regions_by_delay(tables[DELIVERY_DELAY]),
        "top_sellers": select_top_sellers(tables[SELLER_SATISFACTION], n),
        "detail_tables": rank_all_gold_rows(tables),
    }


def _validate_top_n(n: int) -> int:
    if n not in TOP_N_RANGE:
        raise ValueError(
            f"n must be from {TOP_N_RANGE[0]} to {TOP_N_RANGE[-1]}, not {n}"
        )
    return n


def dashboard_kpi_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue, order count, mean order value, delay, satisfaction, top state and category."""
    return summarize_kpis(gold.gold_tables(spark, source_dir))


def dashboard_revenue_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all customer states ranked by revenue."""
    return rank_regions_by_revenue(gold.gold_revenue_by_region(spark, source_dir))


def dashboard_delay_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all customer states ranked by mean delivery delay, lowest first."""
    return rank_regions_by_delay(gold.gold_delivery_delay(spark, source_dir))


def dashboard_top_categories(
    spark: SparkSession, source_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top `n` product categories by revenue; `n` must be from 5 to 20."""
    return select_top_categories(gold.gold_revenue_by_category(spark, source_dir), n)


def dashboard_top_sellers(
    spark: SparkSession, source_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top `n` sellers by mean review score; `n` must be from 5 to 20."""
    return select_top_sellers(gold.gold_seller_satisfaction(spark, source_dir), n)
