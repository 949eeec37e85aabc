"""Column expressions for dates and wall-clock times.

The service's timestamps are timezone-naive. Nothing here converts them to a timezone-aware type, so
results are independent of the session time zone, even during a daylight saving gap.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    date_format,
    dayofmonth,
    floor,
    get,
    lit,
    make_dt_interval,
    month,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    translate,
    trunc,
    unix_date,
    weekday,
    when,
)

from kickabout.functions import ColumnOrName, column

SECONDS_PER_DAY = 86_400
HOURS_PER_DAY_PART = 6

# The four six-hour day parts, starting at midnight, and the service's greeting for each.
DAY_PARTS = ("night", "morning", "day", "evening")
GREETINGS = ("Доброй ночи!", "Доброе утро!", "Добрый день!", "Добрый вечер!")

_DAY_FIRST_PATTERN = r"\A(\d\d?)\.(\d\d?)\.([1-9]\d\d\d) ({hours}):([0-5]\d)\z"
_TIME_OF_DAY_PATTERN = r"\A([01]?\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; ``lit`` alone would apply the system time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def is_within_window(
    time: ColumnOrName,
    now: datetime,
    *,
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
) -> Column:
    """Check whether a timestamp falls in a window around ``now``, bounds inclusive."""
    return column(time).between(
        timestamp_ntz_literal(now - before), timestamp_ntz_literal(now + after)
    )


def second_of_day(time: ColumnOrName) -> Column:
    """Return the whole seconds since midnight."""
    return F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def time_slot(time: ColumnOrName, width: timedelta) -> Column:
    """Return the time bucket index, counted from year 1; ``width`` must be in whole seconds."""
    if width <= timedelta(0) or width.microseconds:
        raise ValueError(
            f"a slot must last a positive whole number of seconds, not {width}"
        )
    return floor(
        seconds_between(timestamp_ntz_literal(datetime.min), time)
        / int(width.total_seconds())
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, truncated towards zero."""
    return (column(end) - column(start)).cast("long")


def epoch_day(time: ColumnOrName) -> Column:
    """Return days since the Unix epoch; null maps to a sentinel that sorts before every date."""
    return coalesce(unix_date(column(time).cast("date")), lit(-(2**31)))


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(column(time).cast("date"), "month")


def day_part(time: ColumnOrName, labels: Sequence[str] = DAY_PARTS) -> Column:
    """Return the label of the six-hour day part containing a timestamp."""
    part_index = (F.hour(time) / HOURS_PER_DAY_PART).cast("int")
    return get(lit(list(labels)), part_index)


def is_weekend(time: ColumnOrName) -> Column:
    return weekday(time) >= 5


def is_younger_than(birthday: ColumnOrName, years: int, today: date) -> Column:
    """Check whether a person is under ``years`` old; false if they turn that age ``today``."""
    return column(birthday) > add_months(lit(today), -12 * years)


def age_in_years(birthday: ColumnOrName, today: date) -> Column:
    """Return the age in completed years; a future date gives minus the whole years until it."""

    def to_yyyymmdd(day: ColumnOrName) -> Column:
        return F.year(day).cast("long") * 10_000 + month(day) * 100 + dayofmonth(day)

    return ((to_yyyymmdd(lit(today)) - to_yyyymmdd(birthday)) / 10_000).cast("int")


def anniversary_weekday(day: ColumnOrName, year: int) -> Column:
    """Return the weekday (Monday = 0) of a date's anniversary in ``year``.

    Returns null for 29 February in a non-leap year.
    """
    month_and_day = substring(column(day).cast("string"), -5, 5)
    return weekday(concat(lit(f"{year:04d}-"), month_and_day).try_cast("date"))


def format_time_of_day(time: ColumnOrName) -> Column:
    """Format the time of day like ``09:05``."""
    return substring(substring_index(column(time).cast("string"), " ", -1), 1, 5)


def format_kickoff_time(time: ColumnOrName) -> Column:
    """Format a timestamp like ``07 June, 09:05``."""
    return concat(
        date_format(column(time).cast("date"), "dd MMMM, "), format_time_of_day(time)
    )


def parse_day_first(text: ColumnOrName, clock_hours: int = 12) -> Column:
    """Strictly parse a day-first timestamp like ``7.03.2021 9:45``; return null if invalid.

    The 12-hour format is always treated as AM: hours range from 1 to 12, and 12 maps to 0. With
    ``clock_hours=24`` they range from 0 to 23.
    """
    hour_pattern = {12: "0?[1-9]|1[0-2]", 24: r"[01]?\d|2[0-3]"}[clock_hours]
    pattern = _DAY_FIRST_PATTERN.format(hours=hour_pattern)
    year_first = regexp_replace(text, pattern, "$3-$2-$1 $4:$5")
    normalized = replace(year_first, lit(f" {clock_hours}:"), lit(" 0:"))
    return when(column(text).rlike(pattern), normalized.try_cast("timestamp_ntz"))


def parse_dotted_date(text: ColumnOrName) -> Column:
    """Parse a date like ``2018.08.01``; return null if invalid."""
    dashed = translate(text, ".", "-")
    return when(
        column(text).rlike(r"\A\d{4}\.\d{1,2}\.\d{1,2}\z"), dashed.try_cast("date")
    )


def parse_time_of_day(text: ColumnOrName) -> Column:
    """Parse a time like ``18:29:59`` into seconds since midnight; return null if invalid."""
    parts = split(text, ":").try_cast("array<int>")
    hour, minute, second = (get(parts, position) for position in range(3))
    return when(
        column(text).rlike(_TIME_OF_DAY_PATTERN), hour * 3600 + minute * 60 + second
    )


def parse_dotted_time(text: ColumnOrName) -> Column:
    """Parse a timestamp like ``2018.08.01 18:29:59``; return null if invalid."""
    date_text, time_text = (
        regexp_extract(text, r"\A(\S+) (\S+)\z", group) for group in (1, 2)
    )
    since_midnight = make_dt_interval(secs=parse_time_of_day(time_text))
    return parse_dotted_date(date_text).cast("timestamp_ntz") + since_midnight
