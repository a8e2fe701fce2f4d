"""Current-state resolution for versioned rows.

Loads deliver repeated rows and older versions of the same id. The current
state of an id is the row with the latest ``updated_at`` (a null stamp counts
as oldest); equal stamps are broken by the row that is largest when compared
column by column in table order.

Implemented as ``groupBy(id).agg(max(struct(updated_at, every column)))``:
Spark compares structs field by field with nulls smallest, which is exactly the
rule above. The rows are hash-partitioned on the id first, so the aggregate
runs in parallel on the shuffled partitions rather than in the scan tasks
(repeats are a few percent of the rows, so a map-side combine would save
little), and the result stays partitioned by the id for the joins that
follow (``partitioned``; the key is then returned as grouped, by which Spark knows
the partitioning). Dimensions are joined on keys that repeat in the other table; they
go without, so that such a join shuffles both sides and can split a hot key. An id carries a handful of versions, so no group can grow large even
when one supplier or customer dominates the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str | list[str], version: str = "updated_at",
                   partitioned: bool = True) -> DataFrame:
    """One row per ``key`` (a column or several): the newest version, ties to the largest row."""
    keys = [key] if isinstance(key, str) else key
    cols = df.columns
    ordering = [version] + cols
    packed = F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(ordering)])
    best = df.repartition(*keys).groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(c) if partitioned and c in keys else F.col(f"_best._{i + 1}").alias(c)
                         for i, c in enumerate(cols)])
