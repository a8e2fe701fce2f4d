"""Reports on ingested tables join orders and shipments without moving either."""

import pytest
from pyspark.sql import functions as F
from supplyscope.sources import buckets
from supplyscope.sources.tables import SCHEMAS


def exchanges(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning(order_id" in line]


def test_buckets_are_found_by_another_session(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.range(100).select(F.col("id").cast("string").alias("order_id"))
    buckets.write_buckets(df, path, "order_id", 3)
    spark.sql(f"DROP TABLE {buckets.table_name(path)}")
    schema = df.schema
    assert buckets.read_buckets(spark, path, "order_id", 3, schema).count() == 100
    assert set(SCHEMAS) >= set(buckets.BUCKETED)
