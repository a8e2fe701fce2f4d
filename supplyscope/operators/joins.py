"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in stored rows) that is shipped whole to every executor.
# A few narrow columns of half a million rows stay well under 100 MB.
BROADCAST_MAX_ROWS = 500_000


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | list[str],
                   dim_rows: int, how: str = "left") -> DataFrame:
    """Join ``fact`` to a dimension, broadcasting it only when ``dim_rows`` is small.

    ``dim_rows`` must be an upper bound of the dimension's row count (the
    stored row count of its table is one). Above the bound the join is left to
    the planner: a shuffle join, which adaptive execution may still turn into a
    broadcast from measured sizes and whose skewed partitions it splits.
    """
    if dim_rows <= BROADCAST_MAX_ROWS:
        dim = F.broadcast(dim)
    return fact.join(dim, on=on, how=how)
