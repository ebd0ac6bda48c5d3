"""Tokenization of UTF-8 bytes, and an Arrow UDF wrapper that runs text helpers on executors."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cartlake.llm.corpus import empty_if_null

_PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION)).lower()


def tokenize(text: bytes) -> list[bytes]:
    """Split text into tokens of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


def apply_text_udf(
    func: Callable[[bytes], object], return_type: str, text: Column | str
) -> Column:
    """Apply `func` to each text's UTF-8 bytes and return a column of SQL type `return_type`.

    Texts are sent to Python in Arrow batches and converted one at a time. Nulls are passed as
    empty bytes.
    """
    sql_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(sql_type)

    @arrow_udf(sql_type)
    def apply_to_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return apply_to_batch(empty_if_null(text).cast("binary"))
