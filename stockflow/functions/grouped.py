"""Run a vectorised pandas function over complete key groups, batch by batch.

``groupBy().applyInPandas`` hands Python one group at a time, which costs a
round trip per SKU. Here rows are hash-partitioned by the key and sorted by
(key, order); ``mapInPandas`` streams Arrow batches, and each call of ``fn``
receives all *complete* groups of a batch at once. The group cut by a batch
boundary is carried into the next batch of the same partition, so memory is
the batch size plus one group, and a group is never split.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# The pandas functions run in Python workers. Shipping the package's code by
# value means workers need no installed copy of it (a job submitted from a
# notebook or a zip-less deployment works the same).
cloudpickle.register_pickle_by_value(sys.modules["stockflow"])


def _complete_groups(key: str, fn: Callable[[pd.DataFrame], pd.DataFrame]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            tail = (pdf[key] == pdf[key].iloc[-1]).to_numpy()
            carry = pdf[tail]
            done = pdf[~tail]
            if len(done):
                yield fn(done.reset_index(drop=True))
        if carry is not None and len(carry):
            yield fn(carry.reset_index(drop=True))
    return run


def map_key_groups(df: DataFrame, key: str, order: str, fn: Callable[[pd.DataFrame], pd.DataFrame],
                   schema: str) -> DataFrame:
    """Apply ``fn`` to complete groups of ``key`` (rows sorted by key, order)."""
    ordered = df.repartition(key).sortWithinPartitions(key, order)
    return ordered.mapInPandas(_complete_groups(key, fn), schema)


def group_layout(keys) -> tuple:
    """For rows sorted by key: (starts, lengths, group index per row, position
    in group per row), to scatter rows into a (groups x max length) array."""
    import numpy as np

    values = pd.Series(keys).to_numpy()
    change = np.ones(len(values), dtype=bool)
    change[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(change)
    lengths = np.diff(np.append(starts, len(values)))
    row = np.repeat(np.arange(len(starts)), lengths)
    pos = np.arange(len(values)) - np.repeat(starts, lengths)
    return starts, lengths, row, pos
