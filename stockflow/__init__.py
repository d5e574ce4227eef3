"""stockflow: inventory analytics on Spark.

Turns weekly stock snapshots and goods-movement logs into replenishment metrics
(safety stock, reorder point, EOQ), ABC classes, stock health, supplier lead-time
performance, expiry risk, weekly trends, rule backtests and BI-ready exports.
Every operator is a DataFrame -> DataFrame function, so Catalyst plans the work.
"""

from stockflow.policy import Period, Policy, ReplenishmentRule

__all__ = ["Period", "Policy", "ReplenishmentRule"]
