"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def normalise(value):
    """Comparable form of a cell: numbers rounded to 6 significant places."""
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return round(float(value), 4)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


def assert_same_rows(spark_df, duck_result) -> None:
    spark_rows = rows_of(spark_df.collect())
    duck_rows = rows_of(duck_result.fetchall())
    columns = [d[0] for d in duck_result.description]
    assert list(spark_df.columns) == columns
    assert len(spark_rows) == len(duck_rows)
    assert spark_rows == duck_rows
