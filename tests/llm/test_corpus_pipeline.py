"""Corpus pipeline tests, using synthetic low-quality, duplicate and contaminated documents."""

import corpus_pipeline
from cartlake.llm.corpus import read_corpus
from cartlake.sources.scratch import scratch_table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows

BENCHMARK_ITEM = generate_prose(999, 30)
CLEAN_DOCS = [(i, generate_prose(i, 60 + 30 * i), "abcd"[i % 4]) for i in range(100)]
LOW_QUALITY_DOCS = [
    (100 + i, "$$$ ".join(generate_prose(200 + i).split()), "a") for i in range(20)
]
INJECTED_DOCS = [
    (-1, CLEAN_DOCS[50][1].lower(), "a"),
    (200, f"{CLEAN_DOCS[99][1]} more", "b"),
    (201, f"{generate_prose(300)} {BENCHMARK_ITEM} {generate_prose(301)}", "c"),
]
LABELS = [*((i, 1) for i in range(0, 100, 2)), *((i, 0) for i in range(100, 112))]


def test_each_stage_drops_only_expected_documents(spark, corpus):
    corpus_dir = corpus(
        documents=CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS,
        labels=LABELS,
        benchmark=[(1, BENCHMARK_ITEM)],
    )
    docs = with_conflicting_columns(read_corpus(spark, corpus_dir))
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [range(100, 120), [-1], [200], [201]], strict=True
    ):
        filtered = scratch_table(stage(spark, docs, corpus_dir))
        assert filtered.dtypes == docs.dtypes
        assert_rows(
            docs.select("doc_id").exceptAll(filtered.select("doc_id")), zip(dropped_ids)
        )
        docs = filtered

    n_words = sum(
        len(row.text.split()) for row in mix_stage(spark, docs, corpus_dir).collect()
    )
    assert 1.45 < n_words / sum(len(text.split()) for _, text, _ in CLEAN_DOCS) < 1.55


def test_pipeline_handles_edge_case_documents(spark, corpus):
    mixed = corpus_pipeline.run(spark, corpus(documents=EDGE_CASE_DOCUMENTS)).filter(
        "epoch = 0"
    )
    non_blank_rows = {row[:2] for row in EDGE_CASE_DOCUMENTS if (row[1] or "").split()}
    assert_rows(mixed.select("doc_id", "text"), non_blank_rows)


def test_empty_tables(spark, corpus):
    assert_rows(corpus_pipeline.run(spark, corpus()), [])
