"""Percentages are rounded half-up once, from exact numbers."""

from decimal import Decimal

from supplyscope.functions.rates import count_pct, pct
from supplyscope.plans.governance import aggregates


def test_percentages_round_once(spark):
    rows = [("14421.08", "18633.09", 77.39), ("58054.92", "96621.32", 60.08), ("1.00", "8.00", 12.5),
            ("0.285", "100.00", 0.29), ("-0.285", "100.00", -0.29), ("1.00", "0.00", None)]
    df = spark.createDataFrame([(Decimal(a), Decimal(b), c) for a, b, c in rows],
                               "a decimal(18,4), b decimal(18,4), want double")
    assert all(r["got"] == r["want"] for r in df.withColumn("got", pct("a", "b", 2)).collect())


def test_division_by_zero_is_null(spark):
    df = spark.createDataFrame([(6, 0, 2)], "a int, b int, c int")
    texts = ["SUM(a) / SUM(b)", "SUM(a)/SUM(c)", "100.0 * SUM(a) / (SUM(b) + 0) / 2", "SUM(a / c / b)",
             "SUM(CASE WHEN 'x/y' = 'x/y' THEN a END) / 3", "SUM(a) / CASE WHEN SUM(c) > 1 THEN 4 END",
             "SUM(a) / COUNT (b)", "SUM(a) / -SUM(c)", "SUM(a) / CASE WHEN SUM(c) > 1 THEN 0 END"]
    assert list(aggregates(df, texts).first()) == [None, 3.0, None, None, 2.0, 1.5, 6.0, -3.0, None]


def test_counts_have_the_same_percentage_as_decimals(spark):
    values = [None, 0, 1, -1, 3, 7, 8, 200, 10 ** 14, 2 ** 50, 10 ** 17, -(10 ** 17)]
    df = spark.createDataFrame([(a, b) for a in values for b in values], "a long, b long")
    for digits in (1, 2):
        assert df.filter(~count_pct("a", "b", digits).eqNullSafe(pct("a", "b", digits))).isEmpty()
