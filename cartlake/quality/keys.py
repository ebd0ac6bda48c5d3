"""Audits of the primary and foreign keys, which the source declares but does not enforce."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from cartlake.operators.frames import report_per_table, union_by_name
from cartlake.schemas import key_column
from cartlake.sources.parquet import ParquetFolder

KEYED_TABLES = (
    "shop_orders",
    "customers",
    "sellers",
    "products",
    "product_category_name_translation",
)

# (child table, foreign key column, parent table). Each references the parent's first column.
FOREIGN_KEYS = (
    ("shop_orders", "customer_id", "customers"),
    ("order_items", "order_id", "shop_orders"),
    ("order_payments", "order_id", "shop_orders"),
    ("order_reviews", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
    ("products", "product_category_name", "product_category_name_translation"),
    ("customers", "customer_zip_code_prefix", "geolocation"),
    ("sellers", "seller_zip_code_prefix", "geolocation"),
)


def audit_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row with counts of null keys, duplicate keys, surplus rows and conflicting keys."""
    distinct_rows = df.groupBy(df.columns).count().withColumnRenamed(key, "value")
    key_counts = distinct_rows.groupBy("value").agg(
        expr("sum(count) n"), expr("count(*) n_variants")
    )
    return key_counts.selectExpr(
        f"{_count_where_sql('true')} AS n_rows",
        f"{_count_where_sql('value IS NULL')} AS n_null_keys",
        "count(value) FILTER (WHERE n > 1) AS n_repeated_keys",
        f"{_count_where_sql('value IS NOT NULL')} - count(value) AS n_surplus_rows",
        "count(value) FILTER (WHERE n_variants > 1) AS n_conflicting_keys",
    )


def audit_foreign_key(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return one row with counts of child rows whose `foreign_key` is null or orphaned.

    Child values and parent keys are unioned and grouped, replacing a join with a single
    pre-aggregated shuffle, so skewed or duplicate keys add no extra cost.
    """
    key_counts = (
        child_df.selectExpr(f"{foreign_key} AS value", "false AS is_parent")
        .union(parent_df.selectExpr(parent_key, "true"))
        .groupBy("value")
        .agg(expr("count_if(NOT is_parent) AS n"), expr("bool_or(is_parent) AS found"))
    )
    return key_counts.selectExpr(
        f"{_count_where_sql('true')} AS n_rows",
        f"{_count_where_sql('value IS NULL')} AS n_null",
        f"{_count_where_sql('value IS NOT NULL AND NOT found')} AS n_orphans",
        "count(value) FILTER (WHERE NOT found) AS n_orphan_values",
    )


def _count_where_sql(condition: str) -> str:
    return f"coalesce(sum(n) FILTER (WHERE {condition}), 0)"


def quality_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report uniqueness and not-null violations for the five declared primary keys."""
    source = ParquetFolder(spark, source_dir)
    return report_per_table(
        KEYED_TABLES,
        lambda table: audit_primary_key(source.read(table), key_column(table)),
    )


def quality_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report orphaned row counts for each foreign key in the source tables."""
    source = ParquetFolder(spark, source_dir)

    def audit_relationship(child: str, foreign_key: str, parent: str) -> DataFrame:
        label_cols = [
            lit(child).alias("table_name"),
            lit(foreign_key).alias("column_name"),
        ]
        child_df = source.read(child)
        parent_df = source.read(parent)
        return audit_foreign_key(
            child_df, foreign_key, parent_df, key_column(parent)
        ).select(*label_cols, "*")

    return union_by_name(
        audit_relationship(*relationship) for relationship in FOREIGN_KEYS
    )
