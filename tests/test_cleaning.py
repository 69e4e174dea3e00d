"""Test value parsing and normalization against explicit cases and Python reference logic."""

import math
import random
import re
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from peerbench.functions import dates, display, numbers, text
from peerbench.functions.identifiers import normalize_code, normalize_prefixed_id
from peerbench.plans.staging import parse_event_scores
from peerbench.rules import DEFAULT_RULES
from tests.support import make_df, rows


def read(spark, transform, values, data_type="string"):
    df = make_df(
        spark, [(value,) for value in values], f"value {data_type}"
    ).repartition(2)
    return dict(rows(df.select("value", transform(F.col("value")))))


def learner_id(column):
    return normalize_prefixed_id(column, "LR")


def make_corrupted_strings(tokens, max_tokens):
    """Generate a reproducible set of corrupted strings for fuzz testing."""
    rng = random.Random(5)
    return {
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))
        for _ in range(20_000)
    }


def test_learner_ids_are_normalized_without_truncation(spark):
    cases = {
        **dict.fromkeys(
            ["7", "lr7", "LR-0007", " LR0007 ", "000007", "\t7\xa0\n"], "LR0007"
        ),
        **dict.fromkeys([None, "", " ", "--"]),
        "12345": "LR12345",
        "0": "LR0000",
        "9" * 40: "LR" + "9" * 40,
        "lr-12x": "LR12X",
        "LR": "LR",
        "LR000012X": "LR000012X",
        "- 7": " 7",
        "٧": "٧",
        "ß1": "SS1",
    }
    assert read(spark, learner_id, cases) == cases


def test_prefix_and_width_are_configurable(spark):
    cases = {
        "52": "AB000052",
        "ab-1234567": "AB1234567",
        "AB1234": "AB001234",
        "LR52": "LR52",
    }
    assert read(spark, lambda raw: normalize_prefixed_id(raw, "AB", 6), cases) == cases


def test_learner_ids_match_python_reference(spark):
    def reference(raw):
        cleaned = raw.strip(text.WHITESPACE).upper().replace("-", "")
        digits = cleaned.removeprefix("LR")
        return f"LR{int(digits):04d}" if digits.isdigit() else cleaned or None

    values = make_corrupted_strings(
        ["LR", "lr", "0", "00", "1", "73", "-", " ", "\n", "\xa0", "x"], 6
    )
    assert read(spark, learner_id, values) == {
        value: reference(value) for value in values
    }


def test_session_ids_keep_hyphens_and_zeros(spark):
    cases = {" s-007\r\n": "S-007", "\xa0": None, None: None}
    assert read(spark, normalize_code, cases) == cases


def test_extract_year_returns_first_20xx_match(spark):
    cases = {
        "Class of 2031": "2031",
        "C2026": "2026",
        "2025-2026": "2025",
        "1999": None,
    }
    assert read(spark, dates.extract_year, cases) == cases


def test_parse_integer_rejects_decimals_exponents_and_overflow(spark):
    cases = {
        " +2022\xa0": 2022,
        "-1": -1,
        "2022.0": None,
        "2e3": None,
        "2147483648": None,
    }
    assert read(spark, numbers.parse_integer, cases) == cases


def test_sentinels_require_exact_match(spark):
    cases = {
        None: "missing",
        "": "missing",
        "9999": "likely_null_sentinel",
        "1900": "suspicious_value",
        **dict.fromkeys([" 9999", " ", "abc"], "provided"),
    }
    flags = read(
        spark, lambda raw: text.flag_sentinels(raw, DEFAULT_RULES.year_sentinels), cases
    )
    assert flags == cases


def test_unknown_labels_keep_their_case(spark):
    cases = {
        " kp ": "Knowledge for Practice",
        "patient\xa0\tCARE": "Patient Care",
        " Night  elective ": "Night elective",
        " ": None,
    }
    aliases = DEFAULT_RULES.domain_aliases
    assert (
        read(spark, lambda raw: text.canonicalize_labels(raw, aliases), cases) == cases
    )


def test_parse_number_matches_python_reference(spark):
    def reference(raw):
        trimmed = raw.strip(text.WHITESPACE)
        try:
            number = float(trimmed)
        except ValueError:
            return None
        return (
            number
            if math.isfinite(number) and re.fullmatch("[-+.eE0-9]+", trimmed)
            else None
        )

    values = make_corrupted_strings(
        ["1", "0", "999", ".", "e", "-", "+", " ", "\xa0", "\n", "d", "_", "NaN"], 5
    )
    assert read(spark, numbers.parse_number, values) == {
        value: reference(value) for value in values
    }


def test_long_values_are_parsed_without_truncation(spark):
    digits, padding = "1" * 200_000, " " * 200_000
    cases = {digits: None, digits + "x": None, padding + "5" + padding: 5.0}
    assert read(spark, numbers.parse_number, cases) == cases
    assert (
        read(spark, learner_id, ["0" * 200_000 + "x"]).popitem()[1]
        == "0" * 200_000 + "X"
    )


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.legacy.timeParserPolicy": "LEGACY",
        },
        {"spark.sql.session.timeZone": "Pacific/Kiritimati"},
    ],
)
def test_date_parsing_is_independent_of_session_config(spark, set_conf, settings):
    set_conf(settings)
    cases = {
        **dict.fromkeys(
            ["2024-09-05", "2024-9-5", " 9/5/2024\n", "09/05/24"], date(2024, 9, 5)
        ),
        **dict.fromkeys(
            ["2/30/2024", "2024-09-05 10:00", "0000-01-01", "9/5/024", "2024", None]
        ),
        "9/5/68": date(2068, 9, 5),
        "9/5/69": date(1969, 9, 5),
        "2/29/00": date(2000, 2, 29),
        "10/10/1582": date(1582, 10, 10),
    }
    assert read(spark, dates.parse_mixed_dates, cases) == cases


@pytest.mark.parametrize(
    "malformed", ["nope", "2025-02-30", "9/5/2024", "2024-09-05T10:00"]
)
def test_strict_date_parsing_raises_with_ansi_disabled(spark, set_conf, malformed):
    set_conf({"spark.sql.ansi.enabled": "false"})
    with pytest.raises(PySparkException, match="Malformed delivery date"):
        read(
            spark,
            lambda raw: dates.parse_date_strict(raw, "delivery date"),
            [malformed],
        )


def test_date_window_bounds_are_inclusive(spark):
    start = DEFAULT_RULES.window_start
    end = DEFAULT_RULES.window_end
    cases = {
        **dict.fromkeys([date(2024, 8, 1), date(2025, 6, 30)], "in_expected_window"),
        **dict.fromkeys(
            [date(2024, 7, 31), date(2025, 7, 1)], "outside_expected_window"
        ),
        None: "unparsed",
    }
    assert (
        read(spark, lambda day: dates.flag_date_window(day, start, end), cases, "date")
        == cases
    )


def test_score_classification_uses_first_matching_rule(spark):
    cases = [
        (" p ", None, None, "pass_fail"),
        (None, None, None, "missing_score"),
        ("NaN", "0", None, "other_non_numeric_score"),
        ("1F", "10", None, "other_non_numeric_score"),
        ("-1", " ", None, "numeric_score_missing_max"),
        ("5", "n/a", None, "non_numeric_max_score"),
        ("-5", "0", None, "non_positive_max_score"),
        ("-1", "10", -0.1, "negative_score"),
        ("12", "10", 1.2, "above_max_score"),
        ("0", "10", 0.0, "valid_numeric_in_range"),
        ("1e1", "10.", 1.0, "valid_numeric_in_range"),
    ]
    raw_df = make_df(
        spark, [case[:2] for case in cases], "score_raw string, max_score_raw string"
    )
    assert (
        rows(parse_event_scores(raw_df).drop("score_numeric", "max_score_numeric"))
        == cases
    )


def test_rounding_removes_float_noise_and_negative_zero(spark):
    rounded = read(
        spark, numbers.settle, [0.6 - 0.7, -1e-17, 1 / 1024, -1 / 1024], "double"
    )
    assert sorted(map(str, rounded.values())) == [
        "-0.000976563",
        "-0.1",
        "0.0",
        "0.000976563",
    ]


def test_display_formatting_rounds_half_away_from_zero(spark):
    percents = {
        0.8125: "81.3%",
        0.81249999999: "81.3%",
        0.0: "0.0%",
        1.0: "100.0%",
        None: "—",
    }
    assert read(spark, display.percent, percents, "double") == percents
    gaps = {0.12: "+12.0 pp", -0.1005: "-10.1 pp", -0.0001: "+0.0 pp", None: "—"}
    assert read(spark, display.point_gap, gaps, "double") == gaps
