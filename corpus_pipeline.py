"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables, and
processes the full output of the previous stage. All but the last preserve the input schema. See the
underlying operators for how nulls, empty texts, ties and duplicate rows are handled.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartlake.llm.cli import build_job_parser, run_job
from cartlake.llm.corpus import read_corpus
from cartlake.llm.decontamination import drop_contaminated
from cartlake.llm.exact_dedup import drop_exact_duplicates
from cartlake.llm.mixing import mix_sources
from cartlake.llm.quality import drop_low_quality, training_labels
from cartlake.llm.simhash import drop_near_duplicates
from cartlake.sources.scratch import apply_materialized_steps


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled subset of `docs`."""
    return drop_low_quality(docs, training_labels(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram or an entire item from the benchmark."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights; `epoch` indexes the copies of each document."""
    return mix_sources(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the training mix.

    Stage outputs are materialized as Parquet on shared storage, with at most two stored at a time.
    """
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return apply_materialized_steps(read_corpus(spark, sf_dir), steps)


if __name__ == "__main__":
    args = build_job_parser("Write the training mix of a corpus.").parse_args()
    sys.exit(run_job(run, args.tables, args.out))
