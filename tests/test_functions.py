"""Tests for IP address, numeric and date/time expressions."""

import math
import string
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fleetglass.functions import addresses, dates, numbers
from fleetglass.schemas import DATE, STRING, UTC_TIME, columns
from fleetglass.session import create_small_dataframe, temporarily

# Synthetic IP addresses, most deliberately malformed, mapped to their expected (subnet, host).
EXPECTED_IP_PARTS = {
    None: (-1, -1),
    "": (-1, -1),
    " ": (-2, -2),
    "192.168.1.10": (12625921, 10),
    "0.0.0.0": (0, 0),
    "255.255.255.255": (16777215, 255),
    "1.2.3": (-2, -2),
    "1.2.3.4.5": (-2, -2),
    "2001:db8::1": (-2, -2),
    "::ffff:1.2.3.4": (-3, 4),
    "1.2.3.4:80": (66051, -3),
    "1.2.3.": (66051, -3),
    "...": (-3, -3),
    "300.1.1.999": (19661057, 999),
    "32767.32767.32767.1": (2155839231, 1),
    "32768.0.0.1": (-3, 1),
    "0.0.-1.-2": (-1, -2),
    " 1. 2.+3.004 ": (66051, 4),
    "1e1.2.3.4": (-3, 4),
    "\x001.2.3.4\x7f": (-3, -3),
}
EXPECTED_NUMBERS = {
    "1.5": 1.5,
    " -2e3 ": -2000,
    "1,234.5": 1234.5,
    ".5": 0.5,
    "4.": 4,
    "0,73": 73,
}
INVALID_NUMBERS = [
    None,
    "",
    "abc",
    "1d",
    "NaN",
    "Infinity",
    "1e999",
    ",5",
    "5%",
    "1.2,3",
]


def evaluate(spark, values, data_type, *column_funcs):
    df = create_small_dataframe(spark, zip(values), columns(value=data_type))
    return [
        tuple(row)
        for row in df.select(*(func(df.value) for func in column_funcs)).collect()
    ]


def reference_ip_parts(address):
    def parse_smallint(part):
        text = part.strip(" \t\n\v\f\r")
        digits = text[1:] if text[:1] in ("+", "-") else text
        if (
            digits
            and set(digits) <= set(string.digits)
            and -32768 <= int(text) <= 32767
        ):
            return int(text)
        return None

    if not address or address.count(".") != 3:
        return (-2, -2) if address else (-1, -1)
    a, b, c, d = map(parse_smallint, address.split("."))
    return -3 if None in (a, b, c) else a * 65536 + b * 256 + c, -3 if d is None else d


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_known_addresses_and_numbers(spark, ansi):
    with temporarily(spark, {"spark.sql.ansi.enabled": ansi}):
        parts = evaluate(
            spark, EXPECTED_IP_PARTS, STRING, addresses.ip_anchor, addresses.ip_host
        )
        cleaned = evaluate(
            spark, [*EXPECTED_NUMBERS, *INVALID_NUMBERS], STRING, numbers.to_double
        )
    assert parts == list(EXPECTED_IP_PARTS.values())
    assert [value for (value,) in cleaned] == [
        *EXPECTED_NUMBERS.values(),
        *[0] * len(INVALID_NUMBERS),
    ]


IP_PART_STRATEGY = st.integers(-40000, 40000).map(str) | st.text(
    "0019+- \t\n\v\x00\x1f\x85e:_٣", max_size=6
)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(IP_PART_STRATEGY, min_size=3, max_size=5).map(".".join),
        min_size=60,
        max_size=60,
    )
)
def test_ip_parsing_matches_python_reference(spark, ips):
    parts = evaluate(spark, ips, STRING, addresses.ip_anchor, addresses.ip_host)
    assert parts == [reference_ip_parts(ip) for ip in ips]


def test_negative_ip_parts_are_not_treated_as_error_codes(spark):
    actual = evaluate(
        spark,
        ["0.0.-3.-3", "1.2.3.x", "x.2.3.4", "1", ""],
        STRING,
        addresses.ip_problem,
    )
    assert actual == [(None,), (-3,), (-3,), (-2,), (-1,)]


def test_is_finite_rejects_nan_and_infinity(spark):
    values = [0.0, -1.7e308, math.nan, math.inf, -math.inf, None]
    df = spark.createDataFrame(list(zip(values)), "value double")
    actual = [row[0] for row in df.select(numbers.is_finite(df.value)).collect()]
    assert actual == [True, True, False, False, False, None]


@pytest.mark.parametrize(
    ("end", "months", "first", "last"),
    [
        ("2020-03-01", 6, "2019-09-30", "2020-02-29"),
        ("2020-03-31", 6, "2019-09-30", "2020-02-29"),
        ("2020-03-01", 1, "2020-02-29", "2020-02-29"),
        ("2020-03-01", 0, "2020-03-31", "2020-02-29"),
        ("2021-01-15", 12, "2020-01-31", "2020-12-31"),
    ],
)
def test_month_window(end, months, first, last):
    assert dates.month_window(dates.as_date(end), months) == tuple(
        map(dates.as_date, (first, last))
    )


def test_trailing_window_has_31_days():
    assert dates.trailing_window(date(2020, 3, 1)) == (
        date(2020, 1, 30),
        date(2020, 2, 29),
    )


def test_monthly_range_preserves_day_of_month_after_short_month():
    run_dates = dates.date_range(date(2020, 1, 31), date(2020, 4, 29), "month")
    assert run_dates == [date(2020, 1, 31), date(2020, 2, 29), date(2020, 3, 31)]
    with pytest.raises(ValueError, match="grain"):
        dates.date_range(date(2020, 1, 1), date(2020, 2, 1), "week")


def test_as_date_uses_utc():
    assert dates.as_date("2020-03-01T00:30:00+02:00") == date(2020, 2, 29)
    before = dates.utc_now().date()
    assert before <= dates.as_date(None) <= dates.utc_now().date()


def test_is_in_dates_supports_full_date_range(spark):
    days = [date.min, date(1582, 10, 10), date(2020, 2, 29), date.max]
    df = create_small_dataframe(
        spark, zip([*days, date(2020, 3, 1)]), columns(day=DATE)
    )
    assert df.filter(dates.is_in_dates("day", days)).count() == len(days)
    assert df.filter(dates.is_in_dates("day", [])).isEmpty()


def test_time_expressions_ignore_session_time_zone(spark):
    timestamps = [datetime(2020, 3, 8, 2, 30), datetime(2020, 3, 7, 23, 59, 59, 500000)]
    with temporarily(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = evaluate(
            spark,
            timestamps,
            UTC_TIME,
            dates.start_of_hour,
            dates.microseconds,
            lambda ts: dates.seconds_into_day(ts, lit(date(2020, 3, 8))),
            lambda ts: ts == dates.time_literal("2020-03-08 02:30"),
        )
    assert actual == [
        (datetime(2020, 3, 8, 2), 1583634600_000000, 9000, True),
        (datetime(2020, 3, 7, 23), 1583625599_500000, -1, False),
    ]
