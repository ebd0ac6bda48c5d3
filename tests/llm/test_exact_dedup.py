import re

import pytest
from pyspark.sql.functions import expr

from cartlake.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_copy_report,
    find_heavy_hitters,
    mark_exact_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    run_sql_definition,
    read_corpus_rows,
    with_conflicting_columns,
)
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_rows,
    get_executed_plan,
    settings,
)

DUPLICATE_CASES = [
    (1, "Été"),
    (2, "été"),
    (3, "ÉTé"),
    (4, "Été "),
    (5, None),
    (6, ""),
    (None, ""),
]


def test_report_matches_sql_definition_without_python_udfs(spark, corpus, sample_dir):
    hot_key_docs = [
        (2_000 + i, "Hot TEXT" if i % 2 else "hot text") for i in range(1_200)
    ]
    long_docs = [
        (5_000, "X" * 2_000_000),
        (5_001, "x" * 2_000_000),
        (5_002, "x" * 2_000_000 + "y"),
    ]
    corpus_dir = corpus(
        documents=[
            *read_corpus_rows(sample_dir),
            *EDGE_CASE_DOCUMENTS,
            *hot_key_docs,
            *long_docs,
        ]
    )
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        report = exact_copy_report(spark, corpus_dir)
        assert_rows(report, run_sql_definition(corpus_dir, "exact_copy_report"))
        assert not re.search("Python|Arrow|RDD", get_executed_plan(report))


@pytest.mark.parametrize("counters", [1, 3, 1_000])
def test_heavy_hitter_split_preserves_results(table, counters):
    marked = mark_exact_duplicates(table(DUPLICATE_CASES), counters).drop("digest")
    assert_rows(
        marked,
        [
            (1, 3, 2),
            (2, 2, 1),
            (3, 3, 2),
            (4, 4, 1),
            (5, 6, 3),
            (6, 6, 3),
            (None, 6, 3),
        ],
    )


def test_finds_all_heavy_hitters_with_exact_counts(spark):
    digest = expr(
        "CASE WHEN id % 3 = 0 THEN 'a' WHEN id % 10 = 1 THEN 'b' ELSE string(id) END"
    )
    digests = (
        spark.range(0, 3_000, numPartitions=7)
        .select("id", digest)
        .toDF("doc_id", "digest")
    )
    assert_rows(
        find_heavy_hitters(digests, counters=20),
        [("a", 2_997, 1_000), ("b", 2_981, 200)],
    )


@pytest.mark.parametrize("counters", [1, 1_000])
def test_keeps_one_row_per_text_and_preserves_columns(table, counters):
    docs = with_conflicting_columns(
        table([*DUPLICATE_CASES, *DUPLICATE_CASES, (None, "no id"), (None, "NO ID")])
    )
    deduplicated = drop_exact_duplicates(docs, counters)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows(
        deduplicated.select("doc_id", "digest"),
        [(i, "digest") for i in (2, 3, 4, 6, None)],
    )


def test_empty_table(spark, corpus, table):
    assert_rows(exact_copy_report(spark, corpus()), [])
    assert_rows(drop_exact_duplicates(table([])), [])
