"""Numbers of rows follow the order over all ranges."""

from pyspark.sql import functions as F

from supplyscope.operators.numbering import number_rows


def test_numbers_follow_the_order(spark):
    rows = spark.range(5_000).select(F.when(F.col("id") % 7 > 0, F.col("id") % 7).alias("k"), "id").repartition(5)
    got = [tuple(r) for r in number_rows(rows, F.col("k").desc_nulls_last(), "id").collect()]
    want = sorted(((r["k"], r["id"]) for r in rows.collect()), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert sorted(got, key=lambda r: r[2]) == [(*r, n) for n, r in enumerate(want)]


def test_empty_table(spark):
    assert number_rows(spark.range(0), "id").count() == 0
