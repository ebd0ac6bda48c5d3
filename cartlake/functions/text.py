"""Unicode-aware text handling."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

# Spark SQL has no Unicode normalization function, but it ships ICU for its collations.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def _normalize_unicode(text: Column | str, method: str) -> Column:
    """Normalize text with ICU. ASCII is already normalized and skips the costly reflection call."""
    text = col(text) if isinstance(text, str) else text
    compatibility_forms = lit(False)
    normalized = java_method(lit(_NORMALIZER), lit(method), text, compatibility_forms)
    return when(octet_length(text) > length(text), normalized).otherwise(text)


def fold_name(name: Column | str) -> Column:
    """Normalize a name for matching: strip accents, lowercase, and collapse and trim spaces."""
    normalized = lower(
        regexp_replace(_normalize_unicode(name, "decompose"), r"\p{M}", "")
    )
    return trim(regexp_replace(normalized, " +", " "))


def words(text: Column | str, min_length: int = 3) -> Column:
    """Tokenize text into lowercase, NFC-normalized runs of at least `min_length` letters."""
    pattern = lit(rf"\p{{L}}{{{min_length},}}")
    return regexp_extract_all(lower(_normalize_unicode(text, "compose")), pattern, 0)
