"""Text analysis of review comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, avg, col, count, count_if, explode

from cartlake.functions.orders import has_valid_score, is_low_score
from cartlake.functions.text import words
from cartlake.operators.frames import filter_not_null
from cartlake.sources.parquet import read_table


def read_scored_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read reviews with a valid score and a non-null comment, dropping exact duplicates."""
    reviews = read_table(spark, source_dir, "order_reviews").filter(has_valid_score())
    return filter_not_null(reviews, "review_comment_message").distinct()


def review_terms_by_score(
    spark: SparkSession, source_dir: str, min_reviews: int = 5
) -> DataFrame:
    """Compute review score statistics for each term found in at least `min_reviews` comments."""
    terms = explode(array_distinct(words("review_comment_message")))
    return (
        read_scored_comments(spark, source_dir)
        .select(terms.alias("term"), "review_score")
        .groupBy("term")
        .agg(
            count("*").alias("n_reviews"),
            count_if(is_low_score()).alias("n_low"),
            avg("review_score").alias("mean_score"),
        )
        .filter(col("n_reviews") >= min_reviews)
    )
