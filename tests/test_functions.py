"""Test column expressions against pure Python reference results."""

import math
import re
from collections.abc import Callable
from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions import clock, geo, parsing
from tallyard.functions.shares import hash_draw, wilson_interval
from tallyard.functions.words import words
from tallyard.session import session_options
from tests.building import create_df


def evaluate(
    spark, column_fn: Callable[[Column], Column], data_type: str, values
) -> list:
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def tokenize_in_python(text: str) -> list[str]:
    return [
        token for token in re.split(r"\W+", text.lower()) if re.search("[a-z]", token)
    ]


def test_tokenizer_keeps_only_tokens_with_a_latin_letter(spark):
    texts = ["Ab-c's 12 é x_1", "", None, "слово 12 __"]
    assert evaluate(spark, words, "string", texts) == [
        ["ab", "c", "s", "x_1"],
        [],
        None,
        [],
    ]


def test_tokenizer_matches_python_on_random_unicode(spark):
    rng = Random(0)
    invisible_chars = (
        "\t\N{NO-BREAK SPACE}\N{COMBINING ACUTE ACCENT}\N{ZERO WIDTH JOINER}"
    )
    alphabet = "aaZZ09_   -'.Ééßİı\N{KELVIN SIGN}Σσслово語٣²½𝐀𐐀😀" + invisible_chars
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(3_000)]
    assert evaluate(spark, words, "string", texts) == [
        tokenize_in_python(t) for t in texts
    ]


def test_tokenizer_handles_very_long_tokens(spark):
    texts = ["я" * 300_000 + " ok", "9" * 300_000 + "a"]
    assert evaluate(spark, words, "string", texts) == [["ok"], [texts[1]]]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_slot_counts_are_parsed_leniently(spark, ansi):
    valid_cases = {
        "0": 0,
        "42": 42,
        " 7": 7,
        "7 ": 7,
        "+7": 7,
        "07": 7,
        "7.5": 7,
        "7.": 7,
        "-1": -1,
    }
    valid_cases |= {
        "0.5": 0,
        ".5": 0,
        "-0.9": 0,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "n/a",
        "7x",
        "x7",
        "1e3",
        "+",
        "1.2.3",
        "1 2",
        "2147483648",
        "٣",
    ]
    with session_options(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(
            spark, parsing.slot_count, "string", [*valid_cases, *invalid_inputs]
        )
    assert actual == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_integers_are_parsed_strictly(spark):
    texts = ["+7", "-07", str(2**63 - 1), str(2**63), " 7", "7.0", "7\n", ""]
    actual = evaluate(spark, parsing.whole_number, "string", texts)
    assert actual == [7, -7, 2**63 - 1, None, None, None, None, None]


def test_incomplete_or_invalid_timestamps_parse_to_null(spark):
    invalid_inputs = [
        "2023-02-29 00:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01",
        "2024-3-1 10:00:00",
    ]
    actual = evaluate(
        spark, parsing.clock_time, "string", ["2024-02-29 23:59:59", *invalid_inputs]
    )
    assert actual == [datetime(2024, 2, 29, 23, 59, 59), None, None, None, None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_weekday_and_hour_ignore_session_time_zone(spark, zone):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(9999, 12, 31, 23, 59, 59),
    ]

    def format_weekday_and_hour(ts: Column) -> Column:
        hour = clock.hour_of_week(clock.hour_number(ts))
        return F.concat_ws(
            " ", clock.day_name(hour), clock.day_number(hour), clock.hour_string(hour)
        )

    def truncate_to_second(ts: Column) -> Column:
        return clock.from_second_number(clock.seconds_since_origin(ts))

    with session_options(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(
            spark, format_weekday_and_hour, "timestamp_ntz", timestamps
        ) == [f"{ts:%a} {ts.isoweekday()} {ts.hour}" for ts in timestamps]
        assert evaluate(spark, truncate_to_second, "timestamp_ntz", timestamps) == [
            ts.replace(microsecond=0) for ts in timestamps
        ]


def test_utc_date_is_null_for_out_of_range_epoch_seconds(spark):
    actual = evaluate(
        spark, clock.utc_date, "bigint", [0, 86_399, 86_400, -1, 2**62, None]
    )
    assert actual == [
        date(1970, 1, 1),
        date(1970, 1, 1),
        date(1970, 1, 2),
        None,
        None,
        None,
    ]


def test_antipodal_distance_is_half_the_circumference(spark):
    chords = [0.0, 2.0 * geo.EARTH_RADIUS_M + 1e-6]
    assert evaluate(spark, geo.arc_length, "double", chords) == pytest.approx(
        [0, math.pi * geo.EARTH_RADIUS_M]
    )


def test_wilson_interval_for_one_success_in_four_trials(spark):
    def compute_bounds(successes: Column) -> Column:
        return F.array(*wilson_interval(successes, F.lit(4)))

    assert evaluate(spark, compute_bounds, "bigint", [1]) == [
        pytest.approx([0.0456, 0.6994], abs=1e-4)
    ]


def test_hash_draws_are_uniformly_distributed(spark):
    draws = evaluate(spark, hash_draw, "bigint", range(5_000))
    assert 0 <= min(draws) and max(draws) <= 1
    assert sum(draw <= 0.1 for draw in draws) == pytest.approx(500, abs=70)
