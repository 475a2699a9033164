"""Tests for column expressions on hand-picked values."""

import datetime as dt

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_rows_equal, at
from touchline.functions.results import codes_agree, opponent_result_label, result_label
from touchline.functions.text import (
    remove_thousands_separators,
    normalize_name,
    normalize_whitespace,
    strip_text,
)
from touchline.functions.urls import resolve_url
from touchline.functions.values import (
    rounded_ratio,
    to_count,
    to_date,
    to_number,
    to_integer,
    utc_day,
)


def check(spark, expression, cases: dict, data_type: str = "string") -> None:
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    assert_rows_equal(df.select("value", expression), cases.items(), ordered=True)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_numbers_and_dates_from_strings(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    invalid = dict.fromkeys(
        [
            None,
            "",
            "1d",
            "inf",
            "NaN",
            "1e2",
            "+1",
            "1.",
            ".5",
            "2\n",
            "1234567890",
            "54%",
            "٣",
        ]
    )
    check(spark, to_number("value"), {" 2.50 ": 2.5, "-007": -7.0, **invalid})
    check(
        spark,
        to_integer("value"),
        {" 2.9 ": 2, "-1.9": -1, "0.99999999999999999999": 0, "3 ": 3, **invalid},
    )
    check(spark, to_count("value"), {"4.0": 4, "?": 0, None: 0})
    invalid_dates = [
        "2021-02-30",
        "2021-8-14",
        "14/08/2021",
        "2021-08-14 ",
        "2021-08-14T10:00",
        "0000-01-01",
        None,
    ]
    check(
        spark,
        to_date("value"),
        {"2020-02-29": dt.date(2020, 2, 29), **dict.fromkeys(invalid_dates)},
    )


def test_utc_day_ignores_session_time_zone(spark):
    before_epoch = dt.datetime(1969, 12, 31, 23, 59, tzinfo=dt.UTC)
    check(
        spark,
        utc_day("value"),
        {ts: ts.date() for ts in (at(0), at(-0.000001), before_epoch)},
        "timestamp",
    )


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    cases = [
        (201, 200, 1.01),
        (-201, 200, -1.01),
        (1, 3, 0.33),
        (100_499_999_999, 10**11, 1.0),
        (None, 0, None),
    ]
    df = spark.createDataFrame([case[:2] for case in cases], "total long, count long")
    assert_rows_equal(
        df.select("*", rounded_ratio("total", "count")), cases, tolerance=0
    )


def test_text_normalization(spark):
    value = col("value")
    check(spark, strip_text(value), {"\N{NO-BREAK SPACE}\t a  b \n": "a  b"})
    check(
        spark,
        normalize_whitespace(value),
        {" a\N{NO-BREAK SPACE}\N{EM SPACE}\nb ": "a b"},
    )
    check(
        spark,
        remove_thousands_separators(value),
        {"1,260": "1260", "-1,000,000.5": "-1000000.5", "1,4": "1,4", "a,123": "a,123"},
    )
    check(
        spark,
        normalize_name(value),
        {
            " SÃO\N{NO-BREAK SPACE} Paulo": "sao paulo",
            "e\N{COMBINING ACUTE ACCENT}": "e",
            "Ø": "ø",
        },
    )


def test_result_codes(spark):
    code = col("value")
    check(
        spark,
        result_label(code),
        {"W": "Victoire", "D": "Nul", "L": "Défaite", "w": None},
    )
    check(
        spark,
        opponent_result_label(code),
        {"W": "Défaite", "D": "Nul", "L": "Victoire", None: None},
    )
    check(
        spark,
        codes_agree(code, lit("L")),
        {"W": True, "L": False, "D": False, "x": False},
    )


def test_url_resolution_follows_rfc_3986(spark):
    cases = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g/.": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "?": "http://a/b/c/d;p?",
        "#s": "http://a/b/c/d;p?q#s",
        "": "http://a/b/c/d;p?q",
        "..": "http://a/b/",
        "../../../../g": "http://a/g",
        "/../g": "http://a/g",
        "..g/g./.g": "http://a/b/c/..g/g./.g",
        "g//h/../i": "http://a/b/c/g//i",
        "g?y/../x#s/./t": "http://a/b/c/g?y/../x#s/./t",
        "HTTPS://Z/x/../y": "HTTPS://Z/y",
        None: None,
    }
    check(spark, resolve_url(lit("http://a/b/c/d;p?q"), col("value")), cases)
    check(spark, resolve_url(lit("http://a"), col("value")), {"g": "http://a/g"})
