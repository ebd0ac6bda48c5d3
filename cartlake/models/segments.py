"""Buyer segmentation for marketing campaigns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, greatest, lit, log1p

from cartlake.analytics.buyers import buyer_activity
from cartlake.models.training import SEED, standardize

_RFM_COLUMNS = ("recency_days", "n_orders", "spend")


def buyer_segments(
    spark: SparkSession, source_dir: str, n_segments: int = 5
) -> DataFrame:
    """Return each buyer's recency, frequency and spend (RFM) with a 1-based k-means `segment`.

    The features are log-transformed and standardized so that neither outliers nor differences in
    scale dominate the clustering.
    """
    buyers = buyer_activity(spark, source_dir)
    if buyers.isEmpty():
        return buyers.withColumn("segment", lit(1))
    log_features = {
        f"log_{name}": log1p(greatest(name, lit(0))) for name in _RFM_COLUMNS
    }
    scaled = standardize(buyers.withColumns(log_features), list(log_features))
    features = scaled.withColumn("features", array_to_vector(array(*log_features)))
    model = KMeans(k=n_segments, seed=SEED, tol=0.02).fit(features)
    segment = (col("prediction") + 1).alias("segment")
    return model.transform(features).select(*buyers.columns, segment)
