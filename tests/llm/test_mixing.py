from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod

from cartlake.llm.mixing import (
    MixConfig,
    mix_sources,
    named_weights,
    plan_mix,
    source_mix_report,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_prose,
    split_on_whitespace,
    read_corpus_rows,
    with_conflicting_columns,
)
from tests.support import CLUSTER_LIKE_SETTINGS, assert_rows, settings


def exact_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle((3, 1, 2))))
    capped_targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * sizes.total() - sum(capped_targets.values())
        shares = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        if not (
            over_cap := [
                source for source in shares if shares[source] > 2 * sizes[source]
            ]
        ):
            return capped_targets | shares
        for source in over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def test_sources_reach_targets_with_full_epochs_plus_sampling(
    spark, corpus, sample_dir
):
    skewed_rows = [(2_000 + i, generate_prose(i, 300), "hot") for i in range(600)]
    edge_case_rows = [
        (3_000, "a b", "Z"),
        (3_001, "c", "😀"),
        (3_002, "d", "\uffff"),
        (3_003, None, ""),
    ]
    folder = corpus(
        documents=[
            *read_corpus_rows(sample_dir),
            *EDGE_CASE_DOCUMENTS,
            *skewed_rows,
            *edge_case_rows,
        ]
    )
    sizes, max_doc_sizes = Counter(), Counter()
    for _, text, source, _ in read_corpus_rows(folder):
        sizes[source] += len(split_on_whitespace(text))
        max_doc_sizes[source] = max(
            max_doc_sizes[source], len(split_on_whitespace(text))
        )
    targets = exact_targets(sizes)

    with settings(spark, CLUSTER_LIKE_SETTINGS):
        report = source_mix_report(spark, folder)
    assert_rows(
        report.select("doc_id", "size", "source_size", "target"),
        [
            (i, len(split_on_whitespace(t)), sizes[s], float(targets[s]))
            for i, t, s, _ in read_corpus_rows(folder)
        ],
    )
    sampled_sizes = Counter()
    for row in report.filter("size > 0").collect():
        sampled_sizes[row.source] += row.taken
        assert row.copies <= 2 and row.copies - targets[row.source] // sizes[
            row.source
        ] in (0, 1)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


def test_mix_matches_plan_regardless_of_partitioning(spark, table):
    rows = [(i, generate_prose(i, 5 + i % 50), "abc"[i % 3]) for i in range(300)]
    docs = with_conflicting_columns(
        table([*rows, (300, "long " * 300_000, "d"), *EDGE_CASE_DOCUMENTS])
    )
    expected = [
        (row.doc_id, n) for row in plan_mix(docs).collect() for n in range(row.copies)
    ]
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        mixed_df = mix_sources(docs.repartition(7).withColumn("epoch", lit("replaced")))
        assert mixed_df.columns == [*docs.columns, "epoch"]
        assert_rows(mixed_df.select("doc_id", "epoch"), expected)


def test_duplicate_rows_are_sampled_only_up_to_target(spark, table):
    duplicates = [(1, "two words", "a")] * 1_000 + [
        (None, "three more words", None)
    ] * 2_000
    docs = with_conflicting_columns(
        table([*duplicates, *((i, "one", "b") for i in range(2_000))])
    )
    config = MixConfig(named_weights({"a": 1}, others=1), volume=0.9)
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        planned_counts = (
            plan_mix(docs, config).groupBy("source").agg(count("*"), F.sum("copies"))
        )
        assert_rows(
            planned_counts,
            [("a", 1_000, 1_500), (None, 2_000, 1_000), ("b", 2_000, 3_000)],
        )
        mixed_counts = (
            mix_sources(docs.repartition(5), config).groupBy("source").count()
        )
        assert_rows(mixed_counts, [("a", 1_500), (None, 1_000), ("b", 3_000)])


def test_sampling_is_weighted_by_quality(table):
    docs = table([*((i, "one word", "a") for i in range(6_000)), (-1, "left out", "b")])
    weight = lit([9.0, 1.0, None])[pmod("doc_id", 3)]
    config = MixConfig(
        named_weights({"a": 1}), volume=0.05, quality=lambda words: weight
    )
    sampled_rows = plan_mix(docs, config).filter("copies = 1").collect()
    counts_by_weight = Counter(row.doc_id % 3 for row in sampled_rows)
    assert len(sampled_rows) == 300 and counts_by_weight[2] == 0
    assert counts_by_weight[0] / 300 == pytest.approx(0.9, abs=0.06)


def test_empty_table_and_blank_documents(spark, corpus, table):
    assert_rows(source_mix_report(spark, corpus()), [])
    blank_docs = table([(1, None), (2, " ", "a")])
    assert_rows(plan_mix(blank_docs).select("target", "copies"), [(0, 0)] * 2)
