"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tests.support import SQL

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "source": "string",
        "lang": "string",
    },
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}

EDGE_CASE_DOCUMENTS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (904, "É İ ß \u212a 😀\x00x\u00a0y z\x1f"),
    (905, "one"),
    (906, "Two words"),
    (907, "a row that comes twice", "web"),
    (907, "a row that comes twice", "web"),
    (907, "the same id with another text"),
    (None, "a text without an id"),
    (None, None),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    """blob component count digest draw fingerprint first key keep_id origin rank_no row
score size statistics target weight""".split()
)


def write_corpus(corpus_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write tuples as corpus tables. Missing trailing columns are null; omitted tables are empty."""
    for table, columns in SCHEMAS.items():
        records = [
            dict(zip(columns, row, strict=False)) for row in tables.get(table, [])
        ]
        arrow_table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(arrow_table, corpus_dir / f"{table}.parquet", row_group_size=100)
    return str(corpus_dir)


def read_corpus_rows(corpus_dir: str, table: str = "documents") -> list[tuple]:
    """Read a corpus table as tuples of the columns listed in `SCHEMAS`."""
    arrow_table = pq.read_table(
        f"{corpus_dir}/{table}.parquet", columns=list(SCHEMAS[table])
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def run_sql_definition(corpus_dir: str, name: str) -> list[tuple]:
    """Run the named SQL definition against the corpus tables in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
            )
        return connection.sql(SQL.statement(name)).fetchall()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return df.withColumns(extra_cols | {"a.map": create_map(lit("k"), lit(1))})


def generate_prose(seed: int, n_words: int = 80) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[i : i + 9]).capitalize() for i in range(0, n_words, 9))
    return " ".join(f"{sentence}{rng.choice('..,')}" for sentence in sentences)


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def format_spans(spans: Iterable[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def generate_fuzz_documents(
    seed: int, fragments: Sequence[str], n_docs: int
) -> list[tuple[int, str]]:
    """Generate documents by concatenating random `fragments` to exercise pattern edge cases."""
    rng = random.Random(seed)
    return [
        (i, "".join(rng.choices(fragments, k=rng.randint(1, 40))))
        for i in range(n_docs)
    ]
