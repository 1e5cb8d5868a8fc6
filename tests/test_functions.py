"""Test column expressions. All contact data is synthetic, and much of it is intentionally malformed."""

import json
import re
from datetime import UTC, date, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from skyledger.functions.calendar import (
    MINUTE,
    business_date,
    business_hour,
    business_month,
    elapsed,
    within_days,
)
from skyledger.functions.contacts import normalize_name, with_parsed_contact
from skyledger.functions.durations import duration_minutes, format_minutes
from skyledger.functions.geography import great_circle_km
from skyledger.functions.numbers import div, floor_div
from tests.exports import parse_utc


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on column ``value`` maps each key in ``cases`` to its value."""

    def assert_expression(dtype: str, expression, cases: dict) -> None:
        df = spark.createDataFrame(enumerate(cases), f"position int, value {dtype}")
        results = [
            row[0] for row in df.orderBy("position").select(expression).collect()
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_expression


def test_parses_durations_to_whole_minutes(check):
    cases = {
        "00:00:59": 0,
        "23:59:59": 1439,
        "1:05:00": 65,
        "25:10:59": 1510,
        "123:00:00": 7380,
        " 04:00:00.25\t": 240,
        "01:05:00\n": 65,
        "1 day 02:00:00": 1560,
        "5 days": 7200,
        "-01:05:30": -65,
        "-00:05:00": -5,
        "-1 days 02:00:00": -1320,
        "1 day -02:00:00": 1320,
    }
    check("string", duration_minutes("value"), cases)


def test_invalid_durations_return_null(check):
    invalid = [
        None,
        "",
        "  ",
        "n/a",
        "01:05",
        "01:75:00",
        "01:00:60",
        "02:00:00 1 day",
        "٠١:٠٥:٠٠",
        "9" * 30 + ":00:00",
    ]
    check("string", duration_minutes("value"), dict.fromkeys(invalid))


def test_formats_minutes_without_zero_padding(check):
    check(
        "bigint",
        format_minutes(F.col("value")),
        {0: "0:0:00", 65: "1:5:00", 1510: "25:10:00", None: None},
    )


def test_business_day_starts_at_21_utc(check):
    cases = {
        parse_utc("2016-09-12T20:59:59.999999"): date(2016, 9, 12),
        parse_utc("2016-09-12T21:00"): date(2016, 9, 13),
        parse_utc("1969-12-31T20:59:59"): date(1969, 12, 31),
        None: None,
    }
    check("timestamp", business_date("value"), cases)


def test_business_month_and_hour_respect_time_zone(check):
    instant = parse_utc("2016-08-31T21:00")
    check("timestamp", business_month("value"), {instant: date(2016, 9, 1)})
    check("timestamp", business_month("value", UTC), {instant: date(2016, 8, 1)})
    check(
        "timestamp",
        business_hour("value", timezone(-timedelta(hours=3, minutes=30))),
        {instant: 17},
    )


def test_within_days_includes_start_and_excludes_end(check):
    cases = {
        parse_utc("2016-09-12T20:59:59"): False,
        parse_utc("2016-09-12T21:00"): True,
        parse_utc("2016-09-14T21:00"): False,
    }
    check("timestamp", within_days("value", date(2016, 9, 13), 2), cases)


def test_elapsed_time_is_rounded_down(check):
    minutes = elapsed(F.lit(parse_utc("2016-01-01T00:00")), "value", MINUTE)
    check(
        "timestamp",
        minutes,
        {parse_utc("2016-01-01T00:01:59.9"): 1, parse_utc("2015-12-31T23:59:59.9"): -1},
    )


def test_integer_division_is_exact_beyond_double_precision(check):
    check("bigint", div(F.col("value"), 2), {2**62 + 3: 2**61 + 1, -7: -3})
    check("bigint", floor_div(F.col("value"), 2), {2**62 + 3: 2**61 + 1, -7: -4})


def test_great_circle_distance(check):
    origin = F.struct(F.lit(0.0).alias("latitude"), F.lit(0.0).alias("longitude"))
    distance = F.round(great_circle_km(origin, F.col("value")))
    cases = {(0.0, 0.0): 0, (90.0, 0.0): 10008, (0.0, 180.0): 20015, (None, 1.0): None}
    check("struct<latitude: double, longitude: double>", distance, cases)


def test_normalizes_name_case_and_spaces(check):
    check(
        "string",
        normalize_name("value"),
        {"  ann   lee ": "ANN LEE", "анна\tли": "АННА\tЛИ", " ": None, None: None},
    )


def _expected_contact(text: str | None) -> tuple:
    def reject_constant(constant: str):
        raise ValueError(constant)

    if text is None or not text.strip(" "):
        return "missing", None, None
    try:
        contact = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        contact = None
    if not isinstance(contact, dict):
        return "malformed", None, None
    phone, email = [
        value if isinstance(value, str) else ""
        for value in map(contact.get, ("phone", "email"))
    ]
    return "ok", re.sub("[^0-9]", "", phone) or None, email.strip(" ").lower() or None


def test_contact_parsing_matches_strict_json_parser(spark):
    valid_json = '{"note": {"phone": "1"}, "email": " Ann@Mail.Example ", "phone": "+0 (000) \\u0031-2", "n": [1.5e3]}'
    texts = [
        *[valid_json[:length] for length in range(len(valid_json) + 1)],
        *[
            None,
            "  ",
            "\t",
            "{}",
            " { } ",
            "[]",
            "null",
            '"phone"',
            "12",
            "{}{}",
            "{},{}",
            "{}]",
            "{'phone': '1'}",
        ],
        '{"phone":"1","email":"A"}',
        '{\n"phone"\t:\r"1" }',
        '{"Phone": "1", "phone ": "2", "my phone": "3"}',
        '{"note": "phone", "email": "phone"}',
        '{"note": "\\"phone\\": \\"1\\""}',
        '{"ph\\u006fne": "7"}',
        '{"phone": 12, "email": ["a"]}',
        '{"phone": "٣x", "email": "  "}',
        '{"phone": "1",}',
        '{"phone": NaN}',
        '{"phone": "1"} trailing',
        '{"phone": "1\n2"}',
        json.dumps({"note": "long " * 10_000, "phone": "5"}),
        json.dumps({f"member {i}": "x" for i in range(5000)} | {"phone": "6"}),
    ]
    parsed_df = with_parsed_contact(
        spark.createDataFrame([(text,) for text in texts], "text string"), "text"
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == {
        text: _expected_contact(text) for text in texts
    }
