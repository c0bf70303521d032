"""Exact time arithmetic, and the time formats of the stored tables. Sessions run in UTC."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HISTORY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

_DAY_MICROS = 86_400_000_000
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def to_micros(span: timedelta) -> int:
    """A span in whole microseconds."""
    return span // timedelta(microseconds=1)


def timestamp_literal(moment: datetime | None = None) -> Column:
    """A fixed time, by default the present. A time without a zone is taken as UTC."""
    moment = moment or datetime.now(UTC)
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=UTC))


def in_period(
    time: str, day: str, since: datetime | None, before: datetime | None
) -> Column:
    """Whether a time lies in a period. The test of its ``day``, if stored, prunes partitions."""
    inside = F.lit(True)
    if since:
        inside &= F.col(time) >= timestamp_literal(since)
        inside &= F.isnull(day) | (F.col(day) >= F.to_date(timestamp_literal(since)))
    if before:
        inside &= F.col(time) < timestamp_literal(before)
        inside &= F.isnull(day) | (F.col(day) <= F.to_date(timestamp_literal(before)))
    return inside


def to_epoch_day(moment: Column) -> Column:
    """The day, counted from 1970, of a time in microseconds."""
    return (floor_to_multiple(moment, _DAY_MICROS) / _DAY_MICROS).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end`` minus ``start`` in seconds, with the fraction."""
    return micros_between(start, end) / 1e6


def floor_to_multiple(number: Column, step: int) -> Column:
    """The greatest multiple of ``step`` that is not above an integer."""
    return number - F.pmod(number, F.lit(step))


def time_bucket(time: Column | str, width: timedelta) -> Column:
    """The start, in microseconds since 1970, of the slot of this width that holds a time."""
    return floor_to_multiple(F.unix_micros(time), to_micros(width))


def parse_history_time(text: Column) -> Column:
    """A real time written exactly ``yyyy-MM-dd HH:mm:ss``, else NULL."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"), text.try_cast("timestamp")
    )


def parse_iso_time(text: Column) -> Column:
    """A real time written ``yyyy-MM-ddTHH:mm:ss`` with up to six fraction digits, else NULL."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}(\.\d{{1,6}})?\z"),
        text.try_cast("timestamp"),
    )
