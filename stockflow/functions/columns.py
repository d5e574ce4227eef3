"""Reusable column expressions. All are built-in Spark expressions (JVM side,
whole-stage codegen); none evaluates Python per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c) -> Column:
    """Trimmed ``yyyy-MM-dd`` text as a date; anything else (empty, ``n/a``,
    partial, impossible day, other layouts, NULL) gives NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def monday_of(c) -> Column:
    """The Monday on or before the date of a date or timestamp."""
    return F.date_trunc("week", col(c).cast("date")).cast("date")


def is_stockout(ending) -> Column:
    """1 when ending stock is exactly 0, else 0 (NULL or negative stock is 0)."""
    return F.when(col(ending) == 0, F.lit(1)).otherwise(F.lit(0))


def product_or_null(a, b) -> Column:
    """a x b; NULL when either side is NULL."""
    return col(a) * col(b)


def latest_non_null(value: str, order: str = "week_start_date") -> Column:
    """Aggregate: the value of the latest ``order`` where ``value`` is not NULL."""
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def expiry_bucket(days, edges: Sequence[int], labels: Sequence[str]) -> Column:
    """Label of the first bucket whose upper edge is at or above ``days``.

    With edges (0, 30, 60, 90): <= 0, 1-30, 31-60, 61-90 and above 90.
    """
    d = col(days)
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(d <= edge, label) if expr is None else expr.when(d <= edge, label)
    return expr.otherwise(labels[len(edges)])


def days_band(days, edges: Sequence[float]) -> Column:
    """Days-of-stock band: '<e0', 'e0-e1', ..., 'eN+'; 'unknown' when NULL."""
    d = col(days)
    expr = F.when(d.isNull(), "unknown").when(d < edges[0], f"<{_fmt(edges[0])}")
    for lo, hi in zip(edges, edges[1:]):
        expr = expr.when(d < hi, f"{_fmt(lo)}-{_fmt(hi)}")
    return expr.otherwise(f"{_fmt(edges[-1])}+")


def _fmt(x) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


def plain_decimal_text(c) -> Column:
    """A double as plain text with one decimal (1403.0, 2500000.0), no exponent."""
    return F.format_string("%.1f", col(c))


def round_half_even(c) -> Column:
    return F.bround(col(c), 0)


def clamp(c, lo, hi) -> Column:
    return F.least(F.greatest(col(c), F.lit(lo)), F.lit(hi))
