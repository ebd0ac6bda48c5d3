"""Tests for the quality classifier. Low-quality samples are deliberately corrupted prose."""

import zlib

import numpy as np
import pytest

from cartlake.llm import quality
from cartlake.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    extract_features,
    quality_report,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_prose,
    read_corpus_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows


def generate_low_quality_text(seed):
    words = generate_prose(seed, 40 + seed % 70).split()
    repeated_words = [word for word in words[:5] for _ in range(12)]
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(repeated_words)][
        seed % 3
    ]


DOCS = [
    (i, generate_prose(i, 20 + i) if i % 4 else generate_low_quality_text(i))
    for i in range(200)
]
LABELS = [(i, int(i % 4 > 0)) for i in range(120)]


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_accuracy(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    true_labels = dict(read_corpus_rows(folder, "labels"))
    report = quality_report(spark, folder).collect()
    assert all(row.held_out == held_out(row.doc_id) for row in report)
    assert all(row.predicted == (row.score >= 0.7) for row in report)
    for label in (0, 1):
        predictions = [
            r.predicted
            for r in report
            if r.held_out and true_labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) / len(predictions) >= 0.97


def test_scores_match_regularized_discriminant_analysis(table):
    features_df = extract_features(table(DOCS))
    labels_df = table(
        [*LABELS, *LABELS[:9], (150, None), (None, 1), (151, 7), (999, 0)], "labels"
    )
    model = fit_quality_model(features_df, labels_df, pooling=0.9, shrinkage=0.8)
    rows = features_df.select("statistics", model.score("statistics")).collect()

    features = np.array([row[0] for row in rows])
    labels = np.array([label for _, label in LABELS])
    samples_by_class = [features[: len(labels)][labels == label] for label in (0, 1)]
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in samples_by_class
    ) / len(labels)
    log_densities = []
    for samples in samples_by_class:
        blended_cov = 0.1 * np.cov(samples.T, bias=True) + 0.9 * pooled_cov
        covariance = 0.2 * blended_cov + np.diag(0.8 * np.diag(blended_cov) + 1e-6)
        centred = features - samples.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        log_densities.append(
            np.log(len(samples))
            - (mahalanobis_sq + np.linalg.slogdet(covariance)[1]) / 2
        )
    expected = np.exp(log_densities[1] - np.logaddexp(*log_densities))
    assert [row[1] for row in rows] == pytest.approx(expected, rel=1e-6)


def test_held_out_labels_do_not_leak_and_edge_cases_are_scored(spark, corpus):
    rows = [*DOCS, *EDGE_CASE_DOCUMENTS, (990, generate_prose(1, 200_000))]
    flipped_labels = [(i, 1 - label if held_out(i) else label) for i, label in LABELS]
    report = quality_report(spark, corpus(documents=rows, labels=LABELS)).collect()
    assert len(report) == len(rows) and all(0 <= row.score <= 1 for row in report)
    assert_rows(
        quality_report(spark, corpus(documents=rows, labels=flipped_labels)), report
    )


@pytest.mark.parametrize("broadcast_ids", [0, 1_000])
def test_drops_low_quality_documents_and_preserves_columns(
    table, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(quality, "_MAX_BROADCAST_IDS", broadcast_ids)
    docs = with_conflicting_columns(table(DOCS))
    filtered_df = drop_low_quality(docs, table(LABELS, "labels"))
    assert filtered_df.dtypes == docs.dtypes
    assert_rows(
        filtered_df.select("doc_id", "score"),
        [(i, "score") for i in range(200) if i % 4],
    )


@pytest.mark.parametrize(("labels", "n_kept"), [([], 8), ([(1, 1)], 8), ([(0, 0)], 0)])
def test_empty_or_single_class_labels(table, labels, n_kept):
    assert drop_low_quality(table(DOCS[:8]), table(labels, "labels")).count() == n_kept


def test_empty_table(spark, corpus):
    assert_rows(quality_report(spark, corpus(labels=LABELS)), [])
