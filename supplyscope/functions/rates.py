"""Rate, rounding and weighting expressions shared by every report.

All rounding is half-up and happens once. Percentages are rounded from the exact
counts or amounts by whole-number division. Other values come as doubles, whose
last digits are noise (0.285 is stored as 0.28499999...), so they are first read to
``READ`` decimals, far beyond any digit that is reported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


READ = "decimal(28,12)"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(x: Column | str, digits: int) -> Column:
    """Round half-up to ``digits`` decimals and return a double."""
    return F.round(col_(x).cast(READ), digits).cast("double")


def ratio(part: Column | str, whole: Column | str, scale: float = 100.0) -> Column:
    """``scale * part / whole`` as a double, null when ``whole`` is 0 or null."""
    p, w = col_(part), col_(whole)
    return F.when(w != 0, F.lit(scale) * p.cast("double") / w.cast("double"))


def pct(part: Column | str, whole: Column | str, digits: int) -> Column:
    """Percentage of exact numbers rounded half-up, null on a zero or null denominator."""
    p, w = (col_(c).cast("decimal(22,4)") for c in (part, whole))
    # Half of the last digit is added before dividing: (2 * p * 10**n + w) div (2 * w).
    steps = F.call_function("div", F.abs(p) * F.lit(200 * 10 ** digits) + F.abs(w), F.abs(w) * F.lit(2))
    signed = F.when((p < 0) != (w < 0), -steps).otherwise(steps)
    return F.when(w != 0, signed.cast("double") / F.lit(float(10 ** digits)))


def count_pct(part: Column | str, whole: Column | str, digits: int) -> Column:
    """``pct`` of whole numbers, without the cost of decimals as long as they fit."""
    p, w = (col_(c).cast("bigint") for c in (part, whole))
    most = 2 ** 63 // (200 * 10 ** digits + 1) - 1
    steps = F.call_function("div", F.abs(p) * F.lit(200 * 10 ** digits) + F.abs(w), F.abs(w) * F.lit(2))
    signed = F.when((p < 0) != (w < 0), -steps).otherwise(steps)
    return (F.when(w == 0, F.lit(None).cast("double"))
            .when(p.between(-most, most) & w.between(-most, most), signed.cast("double") / F.lit(float(10 ** digits)))
            .otherwise(pct(part, whole, digits)))


def pct_or_zero(part: Column | str, whole: Column | str, digits: int) -> Column:
    """Percentage rounded half-up, 0 on a zero or null denominator."""
    return F.coalesce(pct(part, whole, digits), F.lit(0.0))


def weighted_mean(x: Column | str, w: Column | str) -> Column:
    """Aggregate ``sum(x*w)/sum(w)``; null when the weights sum to 0."""
    xs, ws = col_(x), col_(w)
    num = F.sum(xs.cast("double") * ws.cast("double"))
    den = F.sum(ws)
    return F.when(den != 0, num / den.cast("double"))


def label_case(x: Column | str) -> Column:
    """``HIGHER_IS_BETTER`` -> ``Higher Is Better``."""
    return F.initcap(F.lower(F.regexp_replace(col_(x), "_", " ")))
