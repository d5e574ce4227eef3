"""Comparison of a Spark result with an oracle result, as sets of rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date() if v.time() == dt.time(0) else v
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalised_rows(pdf: pd.DataFrame, digits: int = 6) -> list[tuple]:
    rows = []
    for rec in pdf.astype(object).where(pdf.notna(), None).itertuples(index=False):
        rows.append(tuple(_norm(v, digits) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(x, y) -> bool:
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    return x == y


def diff_frames(spark_pdf: pd.DataFrame, oracle_pdf: pd.DataFrame, digits: int = 4) -> str | None:
    """None when equal: same columns and the same rows, numbers within a
    relative 1e-9 (rows are paired after sorting on values rounded to ``digits``)."""
    if list(spark_pdf.columns) != list(oracle_pdf.columns):
        return f"columns differ: {list(spark_pdf.columns)} vs {list(oracle_pdf.columns)}"
    a, b = normalised_rows(spark_pdf, 12), normalised_rows(oracle_pdf, 12)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"

    def key(r):
        return tuple((x is None, str(round(x, digits) if isinstance(x, float) else x)) for x in r)

    a, b = sorted(a, key=key), sorted(b, key=key)
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q) for p, q in zip(x, y))]
    if bad:
        return f"{len(bad)} rows differ, first: {bad[0][0]} vs {bad[0][1]}"
    return None
