import csv
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id

from cartlake.errors import (
    CartlakeError,
    DatabaseWriteError,
    SchemaMismatchError,
    StaleBatchError,
)
from cartlake.schemas import INT, SOURCE, TEXT, columns
from cartlake.session import create_small_df
from cartlake.sources.database import Database, embedded_database
from cartlake.sources.keyed_table import KeyedTable
from cartlake.sources.parquet import read_table
from cartlake.sources.scratch import (
    apply_materialized_steps,
    create_scratch_folder,
    get_shared_folder,
)
from tests.support import assert_rows, read_rows

TRANSLATION_TABLE = "product_category_name_translation"
HEADER = ",".join(SOURCE[TRANSLATION_TABLE].names)

# Synthetic comments covering edge cases in quoting, whitespace, encoding and length.
COMMENTS = [
    *('say "hi", twice', '"', '""', '"quoted"', "ends in \\", '\\"', "a\\,b", '",'),
    *("one\ntwo", "one\r\ntwo", "one\rtwo", "\n", "\r\n", "tail\r", "  padded\t ", " "),
    *('\x00"', "\x00\x00,"),
    *("N/A", "null", "#note", "\x00", "﻿mark", "é 😀", "x" * 100_000, None),
]
LONG_MULTILINE_TEXT = 'a "long"\r\n\r\nletter\n' * 600


@pytest.fixture
def database(spark):
    with embedded_database(spark) as embedded_db:
        yield embedded_db


def execute(database, sql):
    connection = database.spark._jvm.java.sql.DriverManager.getConnection(database.url)
    connection.createStatement().execute(sql)
    connection.close()


@pytest.mark.parametrize("connections", [1, 4, 7])
def test_parallel_database_read_returns_each_row_once(spark, database, connections):
    keys = [
        None,
        "",
        " ",
        "0",
        "4000",
        "4000 ",
        "3fff",
        "8",
        "c000x",
        "ffff",
        "ZZ",
        "é",
        "😀" * 9,
    ]
    rows = [(key, "x") for key in keys] * 2 + [("k", text) for text in COMMENTS]
    database = replace(database, connections=connections)
    database.write(
        TRANSLATION_TABLE, create_small_df(spark, rows, SOURCE[TRANSLATION_TABLE])
    )
    stored_df = database.read(TRANSLATION_TABLE)
    assert stored_df.rdd.getNumPartitions() == connections
    assert_rows(stored_df, rows)


@pytest.mark.parametrize("table", ["sellers", "geolocation"])
def test_key_range_partitions_are_balanced_on_sample_data(
    spark, database, sample_dir, table
):
    n_rows = database.write(table, read_table(spark, sample_dir, table))
    stored_df = database.read(table)
    assert_rows(stored_df, read_rows(sample_dir, table))
    assert (
        max(n for _, n in stored_df.groupBy(spark_partition_id()).count().collect())
        < n_rows / 2
    )


def test_overwrite_preserves_declared_column_types(spark, database):
    execute(
        database,
        'CREATE TABLE gold.delay ("customer_state" CLOB, "delai_moyen_jours" DECIMAL(8, 2), '
        '"nb_commandes_livrees" INTEGER)',
    )
    table = "delai_livraison_moyen"
    gold_db = replace(database.in_schema("gold"), table_names={table: "delay"})
    for state in ("old", "new"):
        gold_db.write(
            table,
            create_small_df(spark, [(state, -1.25, 3)], gold_db.read(table).schema),
        )
    assert_rows(gold_db.read(table), [("new", -1.25, 3)])
    stored_types = [
        data_type for _, data_type in spark.read.jdbc(gold_db.url, "gold.delay").dtypes
    ]
    assert stored_types == ["string", "decimal(8,2)", "int"]


def test_source_columns_are_matched_case_insensitively_and_cast(database):
    execute(
        database,
        "CREATE TABLE order_payments (payment_value DOUBLE, order_id VARCHAR(50), note CHAR(1), "
        "payment_sequential BIGINT, payment_type VARCHAR(30), payment_installments DOUBLE)",
    )
    execute(
        database,
        "INSERT INTO order_payments VALUES (9.99, 'a1', 'x', 1, 'boleto', 2.0)",
    )
    assert database.read("order_payments").schema.simpleString() == (
        SOURCE["order_payments"].simpleString()
    )
    assert_rows(database.read("order_payments"), [("a1", 1, "boleto", 2, 9.99)])

    execute(database, "CREATE TABLE sellers (seller_id VARCHAR(50))")
    with pytest.raises(SchemaMismatchError, match="sellers.seller_city"):
        database.verify("sellers")


def test_exists_distinguishes_missing_table_from_unreachable_database(spark, database):
    assert not database.exists("sellers")
    assert not database.in_schema("nowhere").exists("sellers")
    with pytest.raises(Py4JJavaError):
        Database(spark, "jdbc:derby:memory:never_created").exists("sellers")


@pytest.mark.parametrize("lost_tasks", [1, 2])
def test_write_detects_duplicate_rows_from_task_retries(
    spark, database, monkeypatch, lost_tasks
):
    original_jdbc = DataFrameWriter.jdbc
    retries = iter(range(lost_tasks))

    def write_and_retry(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if next(retries, None) is not None:
            original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_and_retry)
    df = create_small_df(spark, [("a", "b")], SOURCE[TRANSLATION_TABLE])
    if lost_tasks == 1:
        assert database.write(TRANSLATION_TABLE, df) == 1
    else:
        with pytest.raises(DatabaseWriteError, match="holds 2 rows, not 1"):
            database.write(TRANSLATION_TABLE, df)
        assert database.read(TRANSLATION_TABLE).isEmpty()


def test_database_repr_omits_credentials(spark):
    # Dummy password, used only in this test.
    database = Database(
        spark, "jdbc:postgresql://db/shop?password=xyzzy", {"password": "xyzzy"}
    )
    assert "xyzzy" not in repr(database)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), columns(key=TEXT, n=INT), ["key"], max_folders=3
    )


def upsert(table, batch, **values):
    """Upsert one row per keyword. A negative value deletes the key; `null` maps to a null key."""
    rows = [(None if key == "null" else key, n) for key, n in values.items()]
    table.upsert(
        create_small_df(table.spark, rows, table.schema), batch, remove=col("n") < 0
    )


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(keyed):
    assert_rows(keyed.read(), [])
    upsert(keyed, 0, a=1, b=1, null=1, c=-1)
    upsert(keyed, 1, a=2, b=-1, null=2)
    upsert(keyed, 2, a=3, d=None)
    assert_rows(keyed.read(), [("a", 3), (None, 2), ("d", None)])
    upsert(keyed, 5, b=4, null=-1)
    assert keyed.superseded() == []
    upsert(keyed, 6)
    assert_rows(keyed.read(), [("a", 3), ("b", 4), ("d", None)])
    assert_rows(keyed.read(before=2), [("a", 2), (None, 2)])
    assert [int(Path(path).name[:10]) for path in keyed.superseded()] == [0, 1, 2]


def test_small_batches_compact_and_expire_without_rewriting_large_snapshot(
    spark, keyed
):
    large_df = spark.range(20_000).selectExpr("md5(string(id)) AS key", "0 AS n")
    keyed.upsert(large_df.union(create_small_df(spark, [("gone", 1)], keyed.schema)), 0)
    upsert(keyed, 1, gone=-1, a=1)
    reopened_table = replace(keyed)
    for batch_id in range(2, 8):
        upsert(reopened_table, batch_id, b=batch_id)
        reopened_table.expire()
    assert_rows(reopened_table.read().filter("n > 0"), [("a", 1), ("b", 7)])
    assert_rows(reopened_table.read(before=7).filter("n > 0"), [("a", 1), ("b", 6)])
    retained_folders = " ".join(
        sorted(path.name[9:] for path in Path(keyed.path).iterdir())
    )
    assert (
        retained_folders
        == "0-snapshot 1-changes 5-changes-since-1 6-changes 7-changes-since-1"
    )
    assert [Path(path).name[9:] for path in reopened_table.superseded()] == [
        "1-changes"
    ]


def test_keyed_table_handles_failed_write_and_batch_replay(keyed):
    upsert(keyed, 0, a=1)
    failing_df = keyed.spark.range(1).select(
        lit("a").alias("key"), raise_error("lost").cast("int")
    )
    with pytest.raises(Exception, match="lost"):
        keyed.upsert(failing_df.toDF("key", "n"), 1)
    assert keyed.last_batch() == 0
    upsert(keyed, 1, b=2)
    upsert(keyed, 1, c=2)
    assert_rows(keyed.read(), [("a", 1), ("c", 2)])
    with pytest.raises(StaleBatchError):
        upsert(keyed, 0, a=9)


def test_materialized_steps_retain_only_final_output(spark):
    result_df = apply_materialized_steps(
        spark.range(2), [lambda df: df.selectExpr("id * 2 AS id")] * 3
    )
    assert_rows(result_df, [(0,), (8,)])
    output_dir = Path(result_df.inputFiles()[0].removeprefix("file:")).parents[1]
    assert list(output_dir.parent.iterdir()) == [output_dir]


def fake_session(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_folder_uses_configured_checkpoint_dir():
    session = fake_session("yarn", "hdfs:///shared")
    assert create_scratch_folder(session).startswith("hdfs:///shared/")
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir_and_rejects_embedded_database(master):
    with pytest.raises(CartlakeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_session(master))
    with pytest.raises(CartlakeError, match="embedded"), embedded_database(
        fake_session(master)
    ):
        pass
