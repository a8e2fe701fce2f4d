"""Tables kept as parquet folders per partition value, replaced partition by
partition through commit records.

A job that adds to a table or rewrites part of it (the batch of an upsert, the
months a late batch changes) writes the new partitions to a fresh folder and
then appends one commit record naming, for each replaced partition value, the
folder that now holds it (or none, when the partition became empty). Readers
take the latest record per partition. Nothing is deleted or overwritten in
place, so a job stopped at any point leaves the table as of the last finished
commit, and rerunning it produces the same table.

Commit records are small JSON files written with Spark, so the store works on
any file system the cluster reads (HDFS, object stores, a shared mount).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyscope.operators.versions import latest_version

PART = "_part"

_COMMIT_SCHEMA = T.StructType([
    T.StructField("part", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("seq", T.LongType())])


class PartitionedTable:
    """One table: parquet folders per partition value plus commit records."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    # ------------------------------------------------------------ state

    def _records(self) -> DataFrame | None:
        try:
            return (self.spark.read.schema(_COMMIT_SCHEMA).option("recursiveFileLookup", "true")
                    .json(f"{self.root}/_commits"))
        except AnalysisException:
            return None

    def state(self) -> dict[str, str]:
        """Current folder of every live partition (one entry per month or batch)."""
        rec = self._records()
        if rec is None:
            return {}
        latest = rec.groupBy("part").agg(F.max_by("path", "seq").alias("path"))
        return {r["part"]: r["path"] for r in latest.collect() if r["path"] is not None}

    def recorded(self) -> set[str]:
        """Every partition value ever committed, including ones now empty."""
        rec = self._records()
        return set() if rec is None else {r["part"] for r in rec.select("part").distinct().collect()}

    def _next_seq(self) -> int:
        rec = self._records()
        if rec is None:
            return 1
        top = rec.agg(F.max("seq")).collect()[0][0]
        return 1 if top is None else top + 1

    def exists(self) -> bool:
        return self._records() is not None

    # ------------------------------------------------------------ read

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """The table, or only the given partition values."""
        live = self.state()
        paths = [p for k, p in sorted(live.items()) if parts is None or k in set(parts)]
        schema = self.schema or (self.spark.read.parquet(paths[0]).schema if paths else None)
        if schema is None:
            raise ValueError(f"table at {self.root} has no data and no declared schema")
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # ------------------------------------------------------------ write

    def commit(self, df: DataFrame, part: F.Column | str, replaced: list[str] | None = None) -> None:
        """Write ``df`` and make it the content of its partitions.

        ``part`` is the column to split by, or the name of the one partition that
        takes all rows. Rows of a partition should lie together, else each task adds a file to it. ``replaced`` lists partition values this commit covers; values in it
        that ``df`` has no rows for become empty.
        """
        if self.schema is None:
            self.schema = df.schema
        txn = f"{self.root}/data/{uuid.uuid4().hex}"
        if isinstance(part, str):
            df.write.mode("errorifexists").parquet(txn)
            records = [(part, txn)]
        else:
            (df.withColumn(PART, part.cast("string"))
               .write.mode("errorifexists").partitionBy(PART).parquet(txn))
            # Answered from the folder names; rows aren't read.
            written = self.spark.read.schema(f"{PART} string").parquet(txn).distinct().collect()
            records = [(r[PART], f"{txn}/{PART}={r[PART]}") for r in written]
        records += [(v, None) for v in sorted(set(replaced or []) - {part for part, _ in records})]
        if records:
            seq = self._next_seq()
            rows = [(part, path, seq) for part, path in records]
            (self.spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1)
                 .write.mode("errorifexists").json(f"{self.root}/_commits/{seq:010d}"))


class VersionedTable:
    """Current state per id, merged batch by batch: newest version wins.

    A merge only appends the newest rows of its batch, however large the table is. Readers
    take the newest version over all batches. Once more than ``MOST_BATCHES`` have
    gathered, they are merged into one. Since the newest version wins whatever the
    order, replaying a batch or merging batches in another order gives the same table.
    """

    MOST_BATCHES = 12

    def __init__(self, spark: SparkSession, root: str, key: str | list[str], schema: T.StructType,
                 version: str = "updated_at"):
        self.key = key
        self.version = version
        self.table = PartitionedTable(spark, root, schema)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return latest_version(rows, self.key, self.version)

    def merge(self, batch: DataFrame) -> None:
        self._append(batch.select(*self.table.schema.fieldNames()), [])
        batches = sorted(self.table.state())
        if len(batches) > self.MOST_BATCHES:
            self._append(self.table.read(batches), batches)

    def _append(self, rows: DataFrame, replaced: list[str]) -> None:
        self.table.commit(self._newest(rows), uuid.uuid4().hex, replaced)

    def read(self) -> DataFrame:
        batches = self.table.state()
        return self._newest(self.table.read()) if len(batches) > 1 else self.table.read()
