"""Ratio and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_percent(num, den, when_zero=None) -> Column:
    """``100 * num / den`` rounded half-up to two places, as a double.

    The rounding is done in exact integer arithmetic
    (``floor((20000 * num + den) / (2 * den)) / 100``), which equals decimal
    half-up rounding for non-negative counts.  ``when_zero`` is returned when
    ``den`` is 0 or null (null by default).
    """
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    value = F.floor((n.cast("long") * 20000 + d) / (d.cast("long") * 2)) / F.lit(100.0)
    fallback = F.lit(None).cast("double") if when_zero is None else F.lit(float(when_zero))
    return F.when(d > 0, value.cast("double")).otherwise(fallback)


def safe_ratio(num, den) -> Column:
    """``num / den`` as an unrounded double, null when ``den`` is 0 or null."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def zero_filled(df, count_cols, pct_cols):
    """Null counts become 0 and null percentages 0.0, with stable types."""
    exprs = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in count_cols}
    exprs.update({c: F.coalesce(F.col(c), F.lit(0.0)).cast("double") for c in pct_cols})
    return df.withColumns(exprs)
