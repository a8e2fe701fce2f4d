"""Access to the raw and current (deduplicated) input tables of one data folder."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.operators.versions import latest_version
from supplyscope.sources.buckets import BUCKETED, read_buckets
from supplyscope.sources.tables import RAW_TABLES, SCHEMAS, VERSIONED, read_table


# Dimension tables whose size decides whether a join broadcasts them.
DIMENSIONS = ["suppliers", "customers", "plants", "parts"]


class Inputs:
    """Lazily built DataFrames over one folder of input tables.

    ``raw(name)`` is the table as stored (repeats included); ``current(name)``
    is one row per id for versioned tables. Nothing is executed here: every
    property is a logical plan that Catalyst prunes and pushes down into.
    """

    def __init__(self, spark: SparkSession, data_dir: str,
                 current: dict[str, DataFrame] | None = None):
        """``current`` optionally supplies tables already cut to current rows
        (for example the output of an upsert store); they replace the files."""
        self.spark = spark
        self.data_dir = data_dir
        self._raw: dict[str, DataFrame] = {}
        self._current: dict[str, DataFrame] = dict(current or {})
        self._rows: dict[str, int] = {}

    def stored_rows(self, name: str) -> int:
        """Stored row count of a table: an upper bound of its current rows.

        The dimension tables are counted together in one job on first use;
        parquet answers counts from file footers, so no data is scanned.
        Counts are remembered for this object only: a table may be replaced under
        the same path later.
        """
        if name not in self._rows:
            names = [name] + [t for t in DIMENSIONS if t != name and t not in self._rows]
            parts = [self.raw(t).agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("t"), "n")
                     for t in names]
            self._rows |= {r["t"]: r["n"] for r in reduce(DataFrame.unionByName, parts).collect()}
        return self._rows[name]

    def raw(self, name: str) -> DataFrame:
        if name in self._current and name not in self._raw:
            return self._current[name]
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.data_dir, name)
        return self._raw[name]

    def current(self, name: str) -> DataFrame:
        if name in self._current:
            return self._current[name]
        if name not in VERSIONED:
            return self.raw(name)
        if name not in self._current:
            self._current[name] = latest_version(self.raw(name), VERSIONED[name],
                                                 partitioned=name not in DIMENSIONS)
        return self._current[name]

    def newest(self, name: str, columns: list[str]) -> DataFrame:
        """These columns of the current rows, moving no column that lies behind the last of them.

        Ties of versions are decided column by column, so rows that tie up to there show
        the same values whichever is taken.
        """
        if name in self._current:
            return self._current[name].select(*columns)
        key, version, names = VERSIONED[name], "updated_at", SCHEMAS[name].fieldNames()
        first = names[:1 + max(names.index(c) for c in columns)]
        rows = self.raw(name).select(*first, *[version] * (version not in first))
        return latest_version(rows, key, partitioned=name not in DIMENSIONS).select(*columns)

    @cached_property
    def orders(self) -> DataFrame:
        return self.current("purchase_orders")

    @cached_property
    def shipments(self) -> DataFrame:
        return self.current("shipments")

    @cached_property
    def suppliers(self) -> DataFrame:
        return self.current("suppliers")

    @cached_property
    def customers(self) -> DataFrame:
        return self.current("customers")

    @cached_property
    def plants(self) -> DataFrame:
        return self.current("plants")

    @cached_property
    def parts(self) -> DataFrame:
        return self.current("parts")

    @cached_property
    def registry(self) -> DataFrame:
        return self.current("metric_registry")

    @classmethod
    def from_ingested(cls, spark: SparkSession, data_dir: str, store_dir: str) -> "Inputs":
        """Inputs whose current tables are the ones ``ingest_raw_tables`` published.

        Reports then skip the per-report version resolution (a shuffle of
        every fact row keyed by id): it ran once per load instead. Orders and shipments
        lie in the same buckets by order, so their join moves neither. Metadata
        tables are still read from ``data_dir``.
        """
        from supplyscope.sources.store import PartitionedTable
        run = PartitionedTable(spark, f"{store_dir}/published").read().first()

        def current(name: str) -> DataFrame:
            path = f"{run['run']}/current/{name}"
            if name in BUCKETED:
                return read_buckets(spark, path, BUCKETED[name], run["buckets"], SCHEMAS[name])
            return spark.read.schema(SCHEMAS[name]).parquet(path)

        return cls(spark, data_dir, current={name: current(name) for name in RAW_TABLES})

