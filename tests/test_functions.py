"""Test column expressions and SQL functions."""

from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from kickabout.functions import clock
from kickabout.functions.routines import register_hello
from kickabout.functions.text import fold_case_and_accents, normalize_filename
from tests.support.tables import make_df, rows_of

# This timestamp falls in a daylight saving gap in the test session's time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 15)


def evaluate(spark, expression, data_type, values):
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in rows_of(df.select(expression))]


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    df = make_df(spark, [(DST_GAP_TIME,)], "x timestamp_ntz").select(
        clock.format_kickoff_time("x"),
        clock.second_of_day("x"),
        clock.timestamp_ntz_literal(DST_GAP_TIME),
        clock.seconds_between(
            clock.timestamp_ntz_literal(DST_GAP_TIME - timedelta(hours=2)), "x"
        ),
        clock.parse_day_first(lit("10.3.2024 2:30")),
    )
    assert rows_of(df) == [
        ("10 March, 02:30", 9015, DST_GAP_TIME, 7200, DST_GAP_TIME.replace(second=0))
    ]


@given(
    times=st.lists(
        st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1)), min_size=20
    )
)
def test_time_slot_and_seconds_between_match_python(spark, times):
    epoch = datetime(1970, 1, 1)
    width = timedelta(hours=4)
    slots = evaluate(spark, clock.time_slot("x", width), "timestamp_ntz", times)
    assert slots == [(time - datetime.min) // width for time in times]
    seconds = evaluate(
        spark,
        clock.seconds_between(clock.timestamp_ntz_literal(epoch), "x"),
        "timestamp_ntz",
        times,
    )
    assert seconds == [int((time - epoch) / timedelta(seconds=1)) for time in times]


def test_day_parts_change_every_six_hours(spark):
    times = [
        datetime(2024, 1, 1, hour, 59) for hour in (0, 5, 6, 11, 12, 17, 18, 23)
    ] + [None]
    register_hello(spark)
    for expression, labels in [
        (clock.day_part("x"), clock.DAY_PARTS),
        (expr("hello(x)"), clock.GREETINGS),
    ]:
        expected = [label for label in labels for _ in range(2)] + [None]
        assert evaluate(spark, expression, "timestamp_ntz", times) == expected
    assert spark.sql("SELECT hello()").first()[0] in clock.GREETINGS


def test_age_counts_completed_years_for_past_and_future_dates(spark):
    birth_dates = [
        date(2000, 2, 28),
        date(2000, 2, 29),
        date(2024, 2, 27),
        date(2024, 2, 28),
        None,
    ]
    ages = evaluate(
        spark, clock.age_in_years("x", date(2023, 2, 28)), "date", birth_dates
    )
    assert ages == [23, 22, 0, -1, None]


@pytest.mark.parametrize(
    ("year", "weekdays"), [(2020, [0, 5, None]), (2021, [1, None, None])]
)
def test_29_february_has_a_weekday_only_in_leap_years(spark, year, weekdays):
    birth_dates = [date(1990, 10, 5), date(2004, 2, 29), None]
    assert (
        evaluate(spark, clock.anniversary_weekday("x", year), "date", birth_dates)
        == weekdays
    )


@pytest.mark.parametrize(
    ("clock_hours", "hours"), [(12, [None, 1, 0, None]), (24, [0, 1, 12, 23])]
)
def test_parse_day_first_supports_12_and_24_hour_formats(spark, clock_hours, hours):
    texts = [f"20.10.2017 {hour}:10" for hour in ("0", "01", "12", "23")]
    parsed = clock.parse_day_first("x", clock_hours)
    assert evaluate(spark, F.hour(parsed), "string", texts) == hours


def test_normalize_filename_only_trims_spaces_and_lowercases_ascii(spark):
    names = ["  A b.JPG ", "\tÉ.PNG\u00a0", "ФОТО", None]
    expected = ["a b.jpg", "\tÉ.png\u00a0", "ФОТО", None]
    assert evaluate(spark, normalize_filename("x"), "string", names) == expected


def test_folding_ignores_case_and_accents_but_preserves_whitespace(spark):
    groups = [
        ["Téramond", "TERAMOND", "te\u0301ramond"],
        ["teramond "],
        ["teramond\u00a0"],
        ["Ёлка", "елка"],
        ["Straße", "STRASSE"],
        ["Ελλάς", "ΕΛΛΑΣ"],
        ["İzmir", "izmir"],
    ]
    keys = [
        set(evaluate(spark, fold_case_and_accents("x"), "string", group))
        for group in groups
    ]
    assert [len(key) for key in keys] == [1] * len(groups)
    assert len(set.union(*keys)) == len(groups)
