"""Predict a product's category from size, weight and listing features with Gaussian naive Bayes.

The model consists of a count, sum and sum of squares per category and feature, computed in one
aggregation. Unlike MLlib's naive Bayes, these sufficient statistics support missing features and
leave-one-out prediction: each labelled product is excluded from its own category's statistics
without retraining.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, log, pandas_udf, struct, when

from cartlake.functions.numbers import zero_if_null
from cartlake.models.training import standardize
from cartlake.operators.frames import filter_not_null
from cartlake.schemas import SOURCE, TEXT
from cartlake.sources.parquet import read_table
from cartlake.sources.scratch import materialize
from cartlake.tables.entities import product_categories

_FEATURE_COLUMNS = [
    field.name for field in SOURCE["products"] if field.dataType != TEXT
]


def predict_product_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's known English category, if any, and its predicted category."""
    raw_products = filter_not_null(
        read_table(spark, source_dir, "products"), "product_id"
    )
    log_features = [
        avg(when(col(name) > 0, log(name))).alias(name) for name in _FEATURE_COLUMNS
    ]
    product_features = raw_products.groupBy("product_id").agg(*log_features)
    labelled = product_features.join(
        product_categories(spark, source_dir), "product_id", "left"
    )
    products = standardize(materialize(labelled), _FEATURE_COLUMNS)

    def sum_powers(power: int) -> Column:
        return array(
            [zero_if_null(F.sum(col(name) ** power)) for name in _FEATURE_COLUMNS]
        )

    # Safe to collect: one row per English category, bounded by the size of the translation table.
    category_stats = (
        filter_not_null(products, "category")
        .groupBy("category")
        .agg(count("*"), sum_powers(0), sum_powers(1), sum_powers(2))
        .collect()
    )
    predicted = _build_classifier_udf(sorted(category_stats))(
        "category", struct(_FEATURE_COLUMNS)
    )
    return products.select(
        "product_id",
        col("category").alias("known_category"),
        predicted.alias("predicted_category"),
    )


def _build_classifier_udf(category_stats: list[Row]) -> Callable[..., Column]:
    """Build a pandas UDF that maps a known category and features to the most likely category.

    Each category is smoothed with one pseudo-observation of mean 0 and variance 1, which keeps
    the variance positive for very small categories.
    """

    @pandas_udf(TEXT)
    def predict_category(labels: pd.Series, features: pd.DataFrame) -> pd.Series:
        is_present = features.notna().to_numpy()
        values = features.to_numpy(dtype=float, na_value=0.0)
        predictions = np.full(len(labels), None)
        best_scores = np.full(len(labels), -np.inf)
        for category, n_products, counts, sums, sum_squares in category_stats:
            in_category = (labels == category).to_numpy()
            held_out = is_present & in_category[:, None]
            n = counts - held_out.astype(float) + 1
            mean = (sums - held_out * values) / n
            variance = (sum_squares - held_out * values**2 + 1) / n - mean**2
            neg_log_likelihood = (
                np.log(variance) + (values - mean) ** 2 / variance
            ) / 2
            scores = np.log(
                np.maximum(n_products - in_category, 1)
            ) - neg_log_likelihood.sum(axis=1, where=is_present)
            is_better = (n_products > in_category) & (scores > best_scores)
            predictions[is_better], best_scores[is_better] = category, scores[is_better]
        return pd.Series(predictions)

    return predict_category
