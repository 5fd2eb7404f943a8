"""Rounding and safe ratios shared by every report.

Ratios are computed in double precision from exact decimal sums, and rounded
half away from zero with one explicit formula,
`sign(x) * floor(abs(x) * 10^d + 0.5) / 10^d`, so the result does not depend
on how a library rounds a binary fraction that only looks like a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")


def round_half_away(col: Column | str, places: int) -> Column:
    """Round a number half away from zero to `places` decimals, as a double."""
    x = as_double(col)
    factor = float(10**places)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(factor) + F.lit(0.5)).cast("double") / F.lit(factor)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator in doubles; NULL when the denominator is 0 or NULL."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """100 x numerator / denominator in doubles; NULL on a zero denominator."""
    return F.try_divide(F.lit(100.0) * as_double(numerator), as_double(denominator))


def money_mean(total: Column | str, count: Column | str) -> Column:
    """total / count rounded half away from zero to whole hundredths, as a double.

    Worked out in whole hundredths: a quotient in binary floating point can fall
    just below a tie and lose a cent. NULL when the count is 0 or NULL.
    """
    hundredths = ((F.col(total) if isinstance(total, str) else total) * 100).cast("long")
    n = F.nullif((F.col(count) if isinstance(count, str) else count).cast("long"), F.lit(0).cast("long"))
    doubled, step = 2 * F.abs(hundredths) + n, 2 * n
    whole = (doubled - F.try_mod(doubled, step)) / step
    return F.signum(hundredths) * F.round(whole) / F.lit(100.0)
