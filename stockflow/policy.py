"""Policy parameters shared by the operators.

The defaults are the business literals of the analytics method: a 95% service
level with z = 1.65, Rp150,000 per order, 20% yearly holding cost, Pareto cut-offs
at 80% and 95%, the slow-mover and overstock multiples and the expiry buckets.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """Replenishment and classification parameters, the same for every SKU."""

    z: float = 1.65
    ordering_cost: float = 150000.0
    holding_rate: float = 0.20
    weeks_per_year: int = 52
    abc_a: float = 0.80
    abc_b: float = 0.95
    slow_quantile: float = 0.25
    slow_multiple: float = 2.0
    overstock_multiple: float = 2.5
    # Upper day limits of the expiry buckets and their labels ("hari" is days).
    expiry_edges: tuple = (0, 30, 60, 90)
    expiry_labels: tuple = ("Expired", "0-30 hari", "31-60 hari", "61-90 hari", "90+ hari")
    urgent_days: float = 7.0
    dead_weeks: int = 13
    # Lower edges of the days-of-stock bands on the stock health page.
    dos_edges: tuple = (7, 14, 30, 60)
    moving_average_weeks: int = 4
    top_k: int = 20
    # Upper coefficient-of-variation limits of the X and Y demand classes.
    xyz_edges: tuple = (0.5, 1.0)
    # Upper week limits of the stock-age bands (weeks since the last receipt).
    age_edges: tuple = (4, 13, 26, 52)


@dataclass(frozen=True)
class ReplenishmentRule:
    """The simple reorder rule replayed by the ledger operators.

    trigger level = base weekly demand x lead weeks (rounded half to even and
    clamped to 1..max_trigger_lead_weeks) x cover_factor. When a week ends below
    it, order max(minimum order, order_up_to_factor x trigger - ending stock),
    arriving after the week's lead time rounded to whole weeks (1..max_arrival_weeks).
    """

    cover_factor: float = 1.5
    opening_factor: float = 1.3
    order_up_to_factor: float = 1.8
    max_trigger_lead_weeks: int = 6
    max_arrival_weeks: int = 8


@dataclass(frozen=True)
class Period:
    """The reporting calendar: Mondays from start through end (inclusive)."""

    start: dt.date = dt.date(2025, 1, 6)
    end: dt.date = dt.date(2026, 12, 28)

    @property
    def end_exclusive(self) -> dt.date:
        return self.end + dt.timedelta(days=7)

    @property
    def last_day(self) -> dt.date:
        return self.end + dt.timedelta(days=6)


DEFAULT_POLICY = Policy()
DEFAULT_RULE = ReplenishmentRule()
DEFAULT_PERIOD = Period()
