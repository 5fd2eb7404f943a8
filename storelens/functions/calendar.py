"""Calendar buckets and gap-free period spines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_label(ts: Column | str) -> Column:
    """'YYYY-MM' of a timestamp or date."""
    return F.date_format(_c(ts), "yyyy-MM")


def month_start(ts: Column | str) -> Column:
    return F.trunc(F.to_date(_c(ts)), "month")


def month_end(ts: Column | str) -> Column:
    return F.last_day(F.to_date(_c(ts)))


def week_ending_sunday(ts: Column | str) -> Column:
    """The Sunday that closes the Monday-to-Sunday week of a date.

    Weeks do not split at New Year: 2024-12-31 and 2025-01-01 share a week.
    """
    d = F.to_date(_c(ts))
    return F.date_add(d, F.lit(6) - F.weekday(d))


def monday_week_label(ts: Column | str) -> Column:
    """'YYYY-Www' where ww counts the Mondays from 1 January up to the date.

    Days before the year's first Monday are week 00, so weeks split at New
    Year: 2023-01-01 is 2023-W00, 2023-01-02 is 2023-W01, 2024-12-31 is
    2024-W53.
    """
    d = F.to_date(_c(ts))
    week = F.floor((F.dayofyear(d) + F.lit(6) - F.weekday(d)) / F.lit(7)).cast("int")
    return F.concat(F.year(d).cast("string"), F.lit("-W"), F.lpad(week.cast("string"), 2, "0"))


PERIOD_STEP = {"day": "1 day", "week": "7 days", "month": "1 month"}


def period_label(ts: Column | str, grain: str) -> Column:
    """The date that labels the period holding `ts`: the day itself, the week's
    Sunday or the month's last day."""
    if grain == "day":
        return F.to_date(_c(ts))
    if grain == "week":
        return week_ending_sunday(ts)
    if grain == "month":
        return month_end(ts)
    raise ValueError(f"unknown grain {grain!r}")


def period_spine(bounds: DataFrame, grain: str, keys: list[str] | None = None) -> DataFrame:
    """Every period label from `first` to `last` (inclusive) per key.

    `bounds` holds one row per key with date columns `first` and `last` that
    are already period labels. The spine grows with the time span, not with
    the data volume.
    """
    keys = keys or []
    if grain == "month":
        # Month ends are not a fixed step apart: walk month starts, then take
        # each one's last day.
        months = F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))
        return bounds.select(*keys, F.explode(months).alias("_m")).select(*keys, F.last_day("_m").alias("ds"))
    step = F.expr(f"interval {PERIOD_STEP[grain]}")
    return bounds.select(*keys, F.explode(F.sequence("first", "last", step)).alias("ds"))
