"""Tests for the corpus report CLI. The credential used here is fake."""

import pytest

from cartlake.llm.cli import main
from tests.support import assert_rows


def test_writes_report_and_refuses_to_overwrite(spark, corpus, tmp_path):
    output_dir = str(tmp_path / "copies")
    for documents, exit_code in (([(1, "Text"), (2, "text")], 0), ([(3, "other")], 1)):
        argv = [
            "exact-copies",
            "--tables",
            corpus(documents=documents),
            "--out",
            output_dir,
        ]
        assert main(argv, spark) == exit_code
        assert_rows(
            spark.read.parquet(output_dir).select("doc_id", "keep_id"), [(1, 2), (2, 2)]
        )


def test_second_secrets_scan_reuses_ledger_findings(spark, corpus, tmp_path):
    corpus_dir = corpus(documents=[(1, "token=not-a-token")])
    ledger_dir = tmp_path / "ledger"
    for output_dir in (str(tmp_path / "first"), str(tmp_path / "second")):
        argv = [
            "secrets",
            "--tables",
            corpus_dir,
            "--out",
            output_dir,
            "--ledger",
            str(ledger_dir),
        ]
        assert main(argv, spark) == 0
        assert_rows(spark.read.parquet(output_dir).select("spans"), [("assign:0:17",)])
    assert len(list(ledger_dir.iterdir())) == 1


def test_rejects_ledger_option_for_unsupported_report():
    with pytest.raises(SystemExit):
        main(["quality", "--tables", "corpus", "--out", "scores", "--ledger", "ledger"])
