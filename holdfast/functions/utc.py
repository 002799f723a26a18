"""Timestamp truncation in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

from holdfast.functions.numeric import floor_div

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def utc_hour(instant: Column) -> Column:
    return timestamp_seconds(
        floor_div(unix_seconds(instant), HOUR_SECONDS) * HOUR_SECONDS
    )


def utc_day(instant: Column) -> Column:
    return date_from_unix_date(
        floor_div(unix_seconds(instant), DAY_SECONDS).cast("int")
    )


def utc_month(instant: Column) -> Column:
    return trunc(utc_day(instant), "month")
