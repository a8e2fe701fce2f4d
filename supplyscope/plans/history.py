"""How reported figures move: month over month, and afterwards as corrections arrive."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyscope.functions.rates import pct
from supplyscope.plans.facts import DEFAULT_AS_OF
from supplyscope.plans.marts import MART_NAMES, MartSet
from supplyscope.session import new_work_dir
from supplyscope.sources.inputs import Inputs
from supplyscope.sources.store import VersionedTable
from supplyscope.sources.tables import SCHEMAS


def mart_history_of(marts: MartSet) -> DataFrame:
    """Every numeric mart measure per supplier and month beside its value a month earlier."""
    keys, parts = ["supplier_id", "order_month"], []
    for name in MART_NAMES:
        found = marts.measures(name, keys)
        names = [c for c, kind in found.dtypes if c not in keys and kind != "string"]
        parts.append(found.select(*keys, *[F.col(c).cast("double").alias(c) for c in names])
                     .unpivot(keys, names, "measure", "value").withColumn("mart", F.lit(name)))
    months = Window.partitionBy("mart", "measure", "supplier_id").orderBy("order_month")
    adjacent = F.lag("order_month").over(months) == F.add_months("order_month", -1)
    return (reduce(DataFrame.unionByName, parts)
            .withColumn("previous_value", F.when(adjacent, F.lag("value").over(months)))
            .select("mart", "measure", "supplier_id", "order_month", "value", "previous_value",
                    (F.col("value") - F.col("previous_value")).alias("change")))


def mart_history(spark, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Month-over-month change of every mart measure per supplier."""
    # Seven aggregates read the same rows, so the shipment join is written once.
    return mart_history_of(MartSet.of(spark, data_dir, as_of).gathered(f"{new_work_dir(spark, 'mart_history')}/orders"))


# Alerts per supplier: the mart measure, its threshold, and whether values above it are bad.
ALERTS = {
    "conflict": ("mart_canonical_otif", "conflict_rate", 50.0, True),
    "revenue_risk": ("mart_revenue_at_risk", "revenue_at_risk_pct", 70.0, True),
    "erp_otif": ("mart_erp_otif", "otif_rate", 40.0, False),
    "lead_time": ("mart_lead_time", "avg_lead_time_days", 15.0, True),
    "fill_rate": ("mart_fill_rate", "fill_rate", 95.0, False),
}


def alert_history_of(measures: DataFrame, alerts: dict = ALERTS) -> DataFrame:
    """Unbroken runs of months in which a supplier's measure is beyond its threshold."""
    rules = measures.sparkSession.createDataFrame(
        [(alert, *rule) for alert, rule in alerts.items()],
        "alert string, mart string, measure string, threshold double, high_is_bad boolean")
    rows = measures.filter("value is not null").join(F.broadcast(rules), ["mart", "measure"])
    latest = rows.groupBy("alert").agg(F.max("order_month").alias("latest"))
    bad = F.when(F.col("high_is_bad"), F.col("value") > F.col("threshold")).otherwise(F.col("value") < F.col("threshold"))
    # Months in a row keep their distance to their number among the bad months.
    month = F.year("order_month") * 12 + F.month("order_month")
    number = F.row_number().over(Window.partitionBy("alert", "supplier_id").orderBy("order_month"))
    runs = (rows.filter(bad).withColumn("run", month - number)
            .groupBy("supplier_id", "alert", "high_is_bad", "run").agg(
                F.min("order_month").alias("first_month"), F.max("order_month").alias("last_month"),
                F.count(F.lit(1)).cast("int").alias("months"), F.min("value").alias("_low"), F.max("value").alias("_high")))
    return runs.join(F.broadcast(latest), "alert").select(
        "supplier_id", "alert", "first_month", "last_month", "months",
        F.when(F.col("high_is_bad"), F.col("_high")).otherwise(F.col("_low")).alias("worst_value"),
        (F.col("last_month") == F.col("latest")).alias("is_open"))


def alert_history(spark, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, alerts: dict = ALERTS) -> DataFrame:
    """When each supplier's alerts began and ended, and how bad they got."""
    return alert_history_of(mart_history(spark, data_dir, as_of), alerts)


class OrderVersions:
    """Every version of every order, kept as a table that later rows are added to.

    A version is known by its order and change stamp, so adding rows again, or in
    another order, neither doubles nor loses one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root, ["order_id", "updated_at"], SCHEMAS["purchase_orders"])

    def add(self, rows: DataFrame) -> None:
        self.table.merge(rows)

    def history(self) -> DataFrame:
        """Each version with the time until which it was valid and the columns that it changed."""
        rows = self.table.read()
        order = Window.partitionBy("order_id").orderBy(F.col("updated_at").asc_nulls_first())
        before = F.lag(F.struct(*rows.columns)).over(order)
        changed = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c))
                                     for c in rows.columns if c != "updated_at"])
        return (rows.withColumn("valid_to", F.lead("updated_at").over(order)).withColumn("_before", before)
                .withColumn("changed_columns", F.when(F.col("_before").isNotNull(), changed)).drop("_before"))

    def as_known_at(self, moment: dt.datetime) -> DataFrame:
        """The orders as they were known at a point in time."""
        since, until, now = F.col("updated_at"), F.col("valid_to"), F.lit(moment).cast("timestamp_ntz")
        return self.history().filter((since.isNull() | (since <= now)) & (until.isNull() | (until > now))) \
                             .drop("valid_to", "changed_columns")


def order_history(spark, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every version of each order with its validity and what changed."""
    versions = OrderVersions(spark, f"{store_dir or new_work_dir(spark, 'order_history')}/versions")
    versions.add(Inputs(spark, data_dir).raw("purchase_orders"))
    return versions.history()


def version_spans(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Which version of each ``key`` was current on which first days of months.

    A row changed within a month is known from the next first day on, and one without
    a stamp always. It is current from ``since`` until before ``until`` (null: still is).
    """
    rank = F.struct("updated_at", *[F.col(c) for c in df.columns if c != "updated_at"])
    since = F.coalesce(F.add_months(F.trunc("updated_at", "MM"), 1), F.lit(dt.date(1000, 1, 1)))
    best = df.groupBy(key, since.alias("since")).agg(F.max(rank).alias("row"))
    until = F.lead("since").over(Window.partitionBy(key).orderBy("since"))
    return best.select(key, "since", until.alias("until"), *[F.col(f"row.{c}") for c in columns])


def otif_restatement_of(orders: DataFrame, shipments: DataFrame, last_report: dt.date) -> DataFrame:
    """OTIF of each order month as known on every later report date.

    Versions are not expanded to dates: each pair of an order's and a shipment's version
    adds to its month when it becomes current and is taken off when it ends. Running sums
    of these changes, few per month, give the figures of every date.
    """
    o = version_spans(orders, "order_id", ["order_date", "promised_delivery_date", "quantity_ordered",
                                           "order_status"])
    s = version_spans(shipments, "shipment_id", ["order_id", "delivery_date", "quantity_shipped"])
    both = (o.filter("order_status = 'DELIVERED'")
            .withColumnsRenamed({"since": "o_since", "until": "o_until"})
            .join(s.filter("delivery_date is not null"), "order_id")
            .withColumn("order_month", F.trunc("order_date", "MM")))
    good = ((F.col("delivery_date") <= F.col("promised_delivery_date"))
            & (F.col("quantity_shipped") >= F.col("quantity_ordered")))
    spans = both.select(
        "order_month", F.coalesce(good, F.lit(False)).cast("int").alias("good"),
        F.greatest("o_since", "since", F.add_months("order_month", 1)).alias("start"),
        F.least("o_until", "until").alias("end")).filter("end is null or start < end")
    changes = (spans.select("order_month", F.inline(F.array(
        F.struct(F.col("start").alias("report_date"), F.lit(1).alias("n"), F.col("good").alias("good")),
        F.struct(F.col("end").alias("report_date"), F.lit(-1).alias("n"), (-F.col("good")).alias("good")))))
        .filter(F.col("report_date") <= F.lit(last_report))
        .groupBy("order_month", "report_date").agg(F.sum("n").alias("n"), F.sum("good").alias("good")))
    dates = changes.select("order_month").distinct().select("order_month", F.explode(F.sequence(
        F.add_months("order_month", 1), F.lit(last_report), F.expr("interval 1 month"))).alias("report_date"))
    month = Window.partitionBy("order_month").orderBy("report_date")
    totals = (dates.join(changes, ["order_month", "report_date"], "left")
              .select("order_month", "report_date", F.sum("n").over(month).alias("total_shipments"),
                      F.sum("good").over(month).alias("otif_count")).filter("total_shipments > 0")
              .withColumn("otif_rate", pct("otif_count", "total_shipments", 2)))
    return totals.withColumn("change", F.col("otif_rate") - F.lag("otif_rate").over(month))


def otif_restatement(spark, data_dir: str, last_report: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How each month's OTIF changed afterwards as late and corrected rows came in."""
    inputs = Inputs(spark, data_dir)
    return otif_restatement_of(inputs.raw("purchase_orders"), inputs.raw("shipments"), last_report)
