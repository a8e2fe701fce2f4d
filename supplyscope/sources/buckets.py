"""Fact tables stored in buckets by order, or by other columns.

Spark joins two tables bucketed alike on the join key without an exchange. Only the
catalogue keeps that layout, so a folder is declared there under a name made from its
path; the files belong to the folder and stay when the declaration is dropped.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The column by which each fact table is joined.
BUCKETED = {"purchase_orders": "order_id", "shipments": "order_id"}


def table_name(path: str) -> str:
    return f"supplyscope_{sha256(path.encode()).hexdigest()[:24]}"


def write_buckets(df: DataFrame, path: str, key: str | list[str], buckets: int) -> None:
    """Write ``df`` to a new folder, one file per bucket, sorted by ``key`` (a column or several)."""
    keys = [key] if isinstance(key, str) else key
    (df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", path).saveAsTable(table_name(path)))


def read_buckets(spark: SparkSession, path: str, key: str, buckets: int, schema: T.StructType) -> DataFrame:
    """A folder written by ``write_buckets``, also in a session that doesn't know it yet."""
    name = table_name(path)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
                  f"INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)
