import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from cartlake.llm.simhash import drop_near_duplicates, near_copy_report, simhash
from cartlake.llm.vantage import find_close_pairs, overlapping_shards, spanning_edges
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    lower_ascii,
    generate_prose,
    split_on_whitespace,
    read_corpus_rows,
    with_conflicting_columns,
)
from tests.support import CLUSTER_LIKE_SETTINGS, assert_rows, settings


def reference_fingerprint(text):
    words = split_on_whitespace(lower_ascii(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if sum(h >> bit & 1 for h in hashes) > len(hashes) / 2
    )


def all_close_pairs(values, radius):
    values = np.unique(values)
    distances = np.bitwise_count(
        values.view(np.uint64)[:, None] ^ values.view(np.uint64)
    )
    return values[np.argwhere(np.triu(distances <= radius, 1))].tolist()


def connected_components(edges):
    components = {}
    for a, b in edges:
        if (component_a := components.setdefault(a, {a})) is not (
            component_b := components.setdefault(b, {b})
        ):
            component_a |= component_b
            components.update(dict.fromkeys(component_b, component_a))
    return components


def generate_fingerprints(seed):
    """Generate random fingerprint chains and a cluster that varies only in even bit positions.

    Consecutive fingerprints in a chain differ by up to five bits.
    """
    rng = random.Random(seed)
    values = {0, 2**63, 2**64 - 1}
    for _ in range(600):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 8)):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            values.add(value)
    values |= {sum((n >> bit & 1) << 2 * bit for bit in range(9)) for n in range(512)}
    return np.array(list(values), np.uint64).view(np.int64)


def create_fingerprint_df(spark, values):
    return spark.createDataFrame(
        [(value,) for value in values.tolist()], "fingerprint long"
    )


def test_report_matches_brute_force(spark, corpus, sample_dir):
    original_words = generate_prose(1, 500).split()
    near_duplicates = [
        (2_000 + i, " ".join(original_words[:i] + original_words[i + 1 :]))
        for i in range(150)
    ]
    rows = [
        *read_corpus_rows(sample_dir)[:400],
        *EDGE_CASE_DOCUMENTS,
        *near_duplicates,
        (3_000, generate_prose(2, 70_000)),
    ]
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    components = connected_components(
        all_close_pairs(np.array([value for _, value in fingerprints], np.uint64), 3)
    )

    def get_canonical_id(value):
        component = components.get(value, {value})
        return min(
            (i for i, other in fingerprints if other in component and i is not None),
            default=None,
        )

    with settings(spark, CLUSTER_LIKE_SETTINGS):
        report = near_copy_report(spark, corpus(documents=rows))
        assert_rows(
            report,
            [
                (i, f"{value:016x}", get_canonical_id(value))
                for i, value in fingerprints
            ],
        )


def test_single_shingle_simhash_equals_shingle_hash(table):
    docs = table([(1, " Éa\tB\n")])
    assert docs.select(simhash("text") == xxhash64(lit("Éa b"))).first()[0]


@pytest.mark.parametrize("radius", [1, 3, 4])
def test_vp_tree_search_matches_brute_force(spark, radius):
    values = generate_fingerprints(radius)
    assert_rows(
        find_close_pairs(create_fingerprint_df(spark, values), radius),
        all_close_pairs(values, radius),
    )


def test_splitting_oversized_shards_preserves_connected_components(spark):
    values = generate_fingerprints(7)
    fingerprint_df = create_fingerprint_df(spark, values).cache()
    shard_sizes = (
        overlapping_shards(fingerprint_df, 3, shard_rows=200)
        .groupBy("mask", "vantage")
        .count()
    )
    assert shard_sizes.agg(F.max("count")).first()[0] <= 200

    edges = spanning_edges(fingerprint_df, 3, shard_rows=200).collect()
    pairs = all_close_pairs(values, 3)
    assert connected_components(edges) == connected_components(pairs)
    assert len(edges) < len(pairs) / 2


def test_deduplication_keeps_one_complete_row_per_cluster(table):
    text = generate_prose(3, 3_000)
    rows = [
        (None, text),
        (7, f"{text} more"),
        (5, text.upper()),
        (5, text.upper()),
        (6, text),
    ]
    rows += [(5, generate_prose(4)), (None, generate_prose(5)), (8, ""), (9, None)]
    docs = with_conflicting_columns(table(rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (5, text.upper()),
        (5, generate_prose(4)),
        (None, generate_prose(5)),
        (8, ""),
    ]
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize("copies", [1, 50])
def test_text_is_shuffled_once_even_with_duplicate_rows(spark, table, capsys, copies):
    docs = table(
        [(1, generate_prose(1)), (2, generate_prose(1)), (3, generate_prose(3))]
        * copies
    )
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        deduplicated_df = drop_near_duplicates(docs)
        deduplicated_df.explain("formatted")
        assert_rows(deduplicated_df.select("doc_id"), zip([1, 3]))
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert sum("row#" in columns for columns in shuffle_inputs) == 1


def test_empty_table(spark, corpus):
    assert_rows(near_copy_report(spark, corpus()), [])
