from collections import defaultdict

from cartlake.llm import decontamination
from cartlake.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_passages,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    run_sql_definition,
    generate_fuzz_documents,
    reference_tokenize,
    generate_prose,
    sha256,
    with_conflicting_columns,
)
from tests.support import CLUSTER_LIKE_SETTINGS, assert_rows, settings

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven"


def reference_contamination(documents, benchmark):
    shingle_index = defaultdict(set)
    for item_id, text in benchmark:
        if words := reference_tokenize(text):
            for start in range(max(len(words) - 9, 1)):
                shingle_index[tuple(words[start : start + 10])].add(item_id)
    shingle_lengths = set(map(len, shingle_index))
    for doc_id, text, *_ in documents:
        words = reference_tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in shingle_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := shingle_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        ids_csv = ",".join(sorted(map(str, matched_ids)))
        yield doc_id, len(words), len(matched_positions), len(matched_ids), sha256(
            ids_csv
        ), bool(matched_positions)


def test_report_matches_sql_definition(spark, sample_dir):
    report = contamination_report(spark, sample_dir)
    assert_rows(report, run_sql_definition(sample_dir, "contamination_report"))
    assert 0 < report.filter("contaminated").count() < 100


def test_report_matches_brute_force_on_small_vocabulary(spark, corpus):
    fragments = ["a ", "a ", "B, ", "b_", "é ", "É\n", "a "]
    items = [
        *generate_fuzz_documents(3, fragments, 25),
        (30, None),
        (31, "?!"),
        (None, "one"),
        (9, "Two, words"),
    ]
    items += [(100, BENCHMARK_ITEM), (100, BENCHMARK_ITEM), (20, BENCHMARK_ITEM)]
    long_doc = (
        990,
        f"{generate_prose(1, 100_000)} {BENCHMARK_ITEM} "
        + f"{BENCHMARK_ITEM} " * 2_000,
    )
    documents = [
        *generate_fuzz_documents(4, fragments, 400),
        *EDGE_CASE_DOCUMENTS,
        long_doc,
    ]
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        report = contamination_report(
            spark, corpus(documents=documents, benchmark=items)
        )
        assert_rows(report, reference_contamination(documents, items))


def test_shared_preamble_does_not_cause_join_explosion(spark, corpus):
    preamble, n = generate_prose(5, 72), 3_000
    items = [(i, f"{preamble} question{i}") for i in range(n)]
    documents = [(i, f"page{i} {preamble}") for i in range(n)]
    ids_digest = sha256(",".join(sorted(map(str, range(n)))))
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        report = contamination_report(
            spark, corpus(documents=documents, benchmark=items)
        )
        assert_rows(report, [(i, 73, 72, n, ids_digest, True) for i in range(n)])


def test_splitting_shingles_skewed_on_both_sides_preserves_results(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(decontamination, "_HOT_PAIRS", 500)
    items = generate_fuzz_documents(6, ["a ", "b "], 20)
    documents = generate_fuzz_documents(7, ["a ", "b "], 100) * 2
    report = contamination_report(spark, corpus(documents=documents, benchmark=items))
    assert_rows(report, reference_contamination(documents, items))


def test_saturated_prefilter_preserves_results(table, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_CELLS", 1)
    docs = table(
        [
            (1, f"so: {BENCHMARK_ITEM.upper()}!"),
            (2, BENCHMARK_ITEM.replace("five", "5")),
            (3, BENCHMARK_ITEM[:-11]),
        ]
    )
    passages = find_passages(
        docs, table([(7, BENCHMARK_ITEM), (8, generate_prose(2, 2_000))], "benchmark")
    )
    assert_rows(
        passages, [(1, 12, [(1, 11), (2, 12)], [7]), (2, 11, [], []), (3, 9, [], [])]
    )


def test_drops_only_contaminated_rows(table):
    docs = with_conflicting_columns(
        table(
            [
                *EDGE_CASE_DOCUMENTS,
                (907, BENCHMARK_ITEM),
                (None, BENCHMARK_ITEM),
                (None, BENCHMARK_ITEM),
            ]
        )
    )
    decontaminated = drop_contaminated(
        docs, with_conflicting_columns(table([(1, BENCHMARK_ITEM)], "benchmark"))
    )
    assert decontaminated.dtypes == docs.dtypes
    assert_rows(
        decontaminated.select("doc_id", "text"),
        [row[:2] for row in EDGE_CASE_DOCUMENTS],
    )


def test_empty_tables(spark, corpus):
    assert_rows(
        contamination_report(spark, corpus(benchmark=[(1, BENCHMARK_ITEM)])), []
    )
    uncontaminated_row = (1, 11, 0, 0, sha256(""), False)
    assert_rows(
        contamination_report(spark, corpus(documents=[(1, BENCHMARK_ITEM)])),
        [uncontaminated_row],
    )
