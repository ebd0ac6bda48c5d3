import math
import re
from datetime import datetime
from decimal import Decimal
from itertools import combinations_with_replacement, product

import pytest
from pyspark.sql.functions import col

from cartlake.functions.dates import days_between, parse_timestamp, seconds_between
from cartlake.functions.geo import EARTH_RADIUS_KM, distance_km
from cartlake.functions.numbers import rounded_ratio, rounded_score
from cartlake.functions.text import fold_name, words
from tests.support import settings

VALID_TIMESTAMPS = {
    "2017-10-02 10:56:33": datetime(2017, 10, 2, 10, 56, 33),
    "2017-1-2 1:2:3": datetime(2017, 1, 2, 1, 2, 3),
    "2017-10-02 10:56:33.987": datetime(2017, 10, 2, 10, 56, 33),
    "2017-10-02 10:56:33abc\n": datetime(2017, 10, 2, 10, 56, 33),
    "2017-10-02 10:56:33+05:00": datetime(2017, 10, 2, 10, 56, 33),
    "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    # This time falls in a daylight saving gap in the session time zone.
    "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
}
INVALID_TIMESTAMPS = [
    *("2017-10-02", "2017-10-02 10:56", "2017-10-02T10:56:33", "2017/10/02 10:56:33"),
    *(
        "2017-10-02 24:00:00",
        "2017-10-02 10:56:60",
        "2017-13-01 10:00:00",
        "2023-02-29 10:00:00",
    ),
    *(
        " 2017-10-02 10:56:33",
        "17-10-02 10:56:33",
        "2017-10-02  10:56:33",
        "2017-010-02 10:56:33",
    ),
    *(
        "0000-00-00 00:00:00",
        "x\n2017-10-02 10:56:33",
        "٢٠١٧-10-02 10:56:33",
        "bad",
        "",
        None,
    ),
]


def evaluate(spark, function, schema, rows):
    """Apply a column function to each row of arguments and return the results in order."""
    df = spark.createDataFrame(rows, schema)
    return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]


def parse_all(spark, texts):
    rows = [(text,) for text in texts]
    return evaluate(spark, lambda _: parse_timestamp("text"), "text string", rows)


def reference_parse_timestamp(text):
    match = re.match(r"(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)", text, re.ASCII)
    try:
        return match and datetime(*map(int, match.groups()))
    except ValueError:
        return None


def test_parse_timestamp_matches_reference_on_corrupted_input(spark):
    # Synthetic corrupted timestamps: every way to overwrite up to two characters.
    texts = {"2017-10-12 1:2:3:45", "2017-1-2 1 10:56:33", "2017-10-12 1:2+1:00"}
    for positions in combinations_with_replacement(range(19), 2):
        for characters in product("6 -+:.TZ\té", repeat=2):
            mutated = dict(enumerate("2017-10-12 10:56:33")) | dict(
                zip(positions, characters)
            )
            texts.add("".join(mutated.values()))
    assert dict(zip(texts, parse_all(spark, texts))) == {
        t: reference_parse_timestamp(t) for t in texts
    }


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_timestamp_parses_valid_input_and_returns_null_otherwise(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = parse_all(spark, [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS])
    assert parsed == [*VALID_TIMESTAMPS.values(), *[None] * len(INVALID_TIMESTAMPS)]


def test_days_between_ignores_time_of_day_and_seconds_between_ignores_dst(spark):
    intervals = [
        (datetime(2023, 1, 1, 23, 59), datetime(2023, 1, 2, 0, 1)),
        (datetime(2023, 3, 12, 1), datetime(2023, 3, 12, 4)),
        (datetime(2023, 1, 3), datetime(2023, 1, 1, 12)),
        (None, datetime(2023, 1, 1)),
    ]
    schema = "start timestamp_ntz, end timestamp_ntz"
    assert evaluate(spark, days_between, schema, intervals) == [1, 0, -2, None]
    assert evaluate(spark, seconds_between, schema, intervals) == [
        120,
        3 * 3600,
        -36 * 3600,
        None,
    ]


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    cases = {
        ("2.01", 2): 1.01,
        ("-2.01", 2): -1.01,
        ("1.00", 3): 0.33,
        ("-0.01", 3): 0.0,
        ("5000000000000.00", 10**15 + 1): 0.0,
        ("1.00", 0): None,
    }
    rows = [(Decimal(total), count) for total, count in cases]
    ratios = evaluate(spark, rounded_ratio, "total decimal(20,2), n bigint", rows)
    assert list(map(repr, ratios)) == list(map(repr, cases.values()))


def test_rounded_score_tolerates_floating_point_error_at_midpoint(spark):
    means = [(4.125,), (math.nextafter(4.125, 0),), (4.1249,)]
    assert evaluate(spark, rounded_score, "mean double", means) == [4.13, 4.13, 4.12]


def test_fold_name_normalizes_only_case_accents_and_spaces(spark):
    names = [("  SÃO   Tomé ",), ("a\tb",), ("Øﬁ",), (None,)]
    assert evaluate(spark, fold_name, "name string", names) == [
        "sao tome",
        "a\tb",
        "øﬁ",
        None,
    ]


def test_words_tokenizes_into_unicode_normalized_letter_sequences(spark):
    texts = [("ÓTIMO, não é ok2go",), ("x " * 20_000 + "fim",), ("",), (None,)]
    assert evaluate(spark, words, "text string", texts) == [
        ["ótimo", "não"],
        ["fim"],
        [],
        None,
    ]


def test_distance_km_returns_great_circle_distance(spark):
    point_type = "struct<lat: double, lng: double>"
    pairs = [
        ((-20.1, -45.2), (-20.1, -45.2)),
        ((0.0, 179.5), (0.0, -179.5)),
        ((10.0, 20.0), (-10.0, -160.0)),
        ((1.0, 1.0), None),
    ]
    same_point, across_date_line, antipodal, null_point = evaluate(
        spark, distance_km, f"a {point_type}, b {point_type}", pairs
    )
    assert (same_point, null_point) == (0.0, None)
    assert across_date_line == pytest.approx(math.radians(1) * EARTH_RADIUS_KM)
    assert antipodal == pytest.approx(math.pi * EARTH_RADIUS_KM)
