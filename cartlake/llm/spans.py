"""Find and mask regex match spans using only built-in SQL functions."""

import operator
from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    ceil,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    format_string,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` reads it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of the Java regex `pattern`.

    The pattern must never match the empty string. Each span has a `start` and exclusive `end` in
    code points, and the `match`. Offsets are cumulative sums of match and gap lengths, so the text
    is never searched again to locate a match.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def to_span(end: Column, i: Column) -> Column:
            return struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("match"),
            )

        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return transform(_prefix_scan(segment_lengths, operator.add), to_span)

    def build_spans_if_matched(matches: Column) -> Column:
        spans = bind(split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return spans_when(size(matches) > 0, spans)

    return bind(regexp_extract_all(text, lit(pattern), 0), build_spans_if_matched)


def with_context(text: Column, spans: Column, width: int) -> Column:
    """Add a `context` field to each span with the `width` characters on either side of it.

    The two sides are joined by a space and may include text from other spans.
    """

    def add_context(utf32_text: Column, span: Column) -> Column:
        before = _slice_utf32(
            utf32_text, greatest(span["start"] - width, lit(0)), span["start"]
        )
        after = _slice_utf32(utf32_text, span["end"], span["end"] + width)
        return span.withField("context", concat_ws(" ", before, after))

    def add_context_if_nonempty(bound_spans: Column) -> Column:
        def add_context_to_all(utf32_text: Column) -> Column:
            return transform(bound_spans, lambda span: add_context(utf32_text, span))

        return spans_when(
            size(bound_spans) > 0, bind(encode(text, "UTF-32"), add_context_to_all)
        )

    return bind(spans, add_context_if_nonempty)


def _slice_utf32(utf32_text: Column, start: Column, end: Column) -> Column:
    """Slice UTF-32 text by code point. The fixed-width encoding avoids scanning to the offset."""
    byte_slice = substring(utf32_text, 4 * start + 1, 4 * (end - start))
    return decode(concat(lit(BOM_UTF32_BE), byte_slice), "UTF-32")


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of a non-empty array by doubling; appending is quadratic."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(acc, lambda x, i: combine(x, _get_or_zero(acc, i - offset)))

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), ceil(log2(size(values))).cast("int"))
        return aggregate(steps, values, scan_step)

    return bind(numbers, scan)


def _get_or_zero(numbers: Column, i: Column) -> Column:
    return coalesce(get(numbers, i), lit(0))


def mask_spans(text: Column | str, spans: Column | str) -> Column:
    """Replace each span (`kind`, `start`, `end`) with `[KIND]`. Spans may be in any order.

    Overlapping spans are merged into one placeholder named after the earliest span, with ties going
    to the longest. Null texts and texts without spans are returned unchanged.
    """

    def replace_spans(utf32_text: Column, sorted_spans: Column, ends: Column) -> Column:
        # UTF-32 is fixed-width, so a gap can be sliced without scanning to its offset.
        def build_segment(span: Column, i: Column) -> Column:
            gap_length = span["start"] - _get_or_zero(ends, i - 1)
            gap_bytes = substring(
                utf32_text, 4 * _get_or_zero(ends, i - 1) + 1, 4 * gap_length
            )
            gap_text = decode(concat(lit(BOM_UTF32_BE), gap_bytes), "UTF-32")
            placeholder = format_string("[%s]", upper(span["kind"]))
            return when(gap_length >= 0, concat(gap_text, placeholder))

        suffix = substr(text, element_at(ends, -1) + 1)
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def mask(sorted_spans: Column) -> Column:
        def mask_encoded(utf32_text: Column) -> Column:
            running_max_ends = _prefix_scan(sorted_spans["end"], greatest)
            return bind(
                running_max_ends,
                lambda ends: replace_spans(utf32_text, sorted_spans, ends),
            )

        return when(size(sorted_spans) > 0, bind(encode(text, "UTF-32"), mask_encoded))

    def to_sort_key(span: Column) -> Column:
        start, end, kind = (span[name].alias(name) for name in ("start", "end", "kind"))
        return struct(start, (-span["end"]).alias("longest_first"), end, kind)

    return coalesce(bind(sort_array(transform(spans, to_sort_key)), mask), text)


def spans_when(condition: Column, spans: Column) -> Column:
    """Return `spans` if `condition` holds, otherwise an empty array without evaluating `spans`."""
    return when(condition, spans).otherwise(array())


def filter_by_kind(spans: Column | str, kinds: Sequence[str]) -> Column:
    """Return the spans whose kind is in `kinds`."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def span_summary(spans: Column | str, core_kinds: Sequence[str]) -> list[Column]:
    """Return a count `n_<kind>` per core kind, `base_sha256` of the core spans, and all `spans`.

    For hashing and output, spans are serialized as comma-separated `kind:start:end` in array order.
    """

    def serialize(span_array: Column | str) -> Column:
        entries = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return [
        *(
            size(filter_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        sha2(serialize(filter_by_kind(spans, core_kinds)), 256).alias("base_sha256"),
        serialize(spans).alias("spans"),
    ]
