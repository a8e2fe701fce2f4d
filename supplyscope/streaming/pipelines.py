"""Structured Streaming pipelines: scored shipments, monthly ERP OTIF and
question routing, kept current as records arrive.

Each pipeline reads its source with ``readStream`` and handles every
micro-batch in ``foreachBatch`` by appending it to a store (see
``supplyscope.sources.store``): the newest version of a record wins whatever
the arrival order, and a replayed batch changes nothing. Progress lives in the
stream checkpoint; because every store write is an idempotent merge committed
before the checkpoint advances, a restart neither loses nor repeats rows.

State is kept in tables rather than in executor memory. Orders are fixed for one run. Every
run first scores those stored shipments again whose order has changed or arrived since.
Monthly figures and warnings are read from the scored shipments, so all agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyscope.functions.rates import pct
from supplyscope.operators.versions import latest_version
from supplyscope.plans.facts import ORDER_COLUMNS, SCORE_COLUMNS, with_scores
from supplyscope.plans.rules import intent_of
from supplyscope.session import new_work_dir
from supplyscope.sources.store import VersionedTable
from supplyscope.sources.tables import SCHEMAS, VERSIONED, read_table


# One table as a file or a folder; Spark takes a path without a pattern for a folder.
SINGLE = "{}.parque[t]"


def file_stream(spark: SparkSession, source_dir: str, table: str, glob: str | None = None,
                files_per_trigger: int | None = None) -> DataFrame:
    """A table's files in ``source_dir`` read as a stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # The pattern names files or folders of part files.
    return reader.parquet(f"{source_dir}/{glob or table + '*.parquet'}")


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    q.awaitTermination()


ORDER_FIELDS = [c for c in ORDER_COLUMNS if c != "order_id"]


class ShipmentScoring:
    """foreachBatch handler: every current shipment with its order and its scores.

    Arriving shipments are joined to the current orders once and appended, so a batch costs
    the same however many shipments are stored. A newer version replaces an older one whatever
    the arrival order; a replayed batch changes nothing.
    """

    def __init__(self, spark: SparkSession, orders: DataFrame, root: str):
        self.orders = orders.select(*ORDER_COLUMNS).withColumn("order_state", F.xxhash64(*ORDER_FIELDS))
        none = self._scored(spark.createDataFrame([], SCHEMAS["shipments"]), 0)
        self.table = VersionedTable(spark, root.rstrip("/"), "shipment_id", none.schema)

    def _scored(self, shipments: DataFrame, run: int) -> DataFrame:
        """Shipment columns first: they decide which version is newest, then the later run."""
        columns = SCHEMAS["shipments"].fieldNames()
        joined = with_scores(shipments.join(self.orders, "order_id", "left"))
        return joined.select(*columns, F.lit(run).cast("long").alias("run"),
                             *[c for c in joined.columns if c not in columns])

    def score_again(self) -> None:
        """Score those stored shipments again whose order is new or has changed."""
        stored = self.table.read()
        last = stored.agg(F.max("run")).first()[0]
        if last is not None:
            now = self.orders.select("order_id", F.col("order_state").alias("_now"))
            changed = stored.join(now, "order_id").filter(~F.col("order_state").eqNullSafe(F.col("_now")))
            self.table.merge(self._scored(changed.select(*SCHEMAS["shipments"].fieldNames()), last + 1))
            self.run = last + 1
        else:
            self.run = 0

    run = 0

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(self._scored(batch, self.run))

    def current(self) -> DataFrame:
        """Current shipments whose order is known."""
        return self.table.read().filter("order_state is not null")

    def scores(self) -> DataFrame:
        return self.current().select(*SCORE_COLUMNS)

    def monthly_otif(self) -> DataFrame:
        delivered = self.scores().filter((F.col("order_status") == "DELIVERED")
                                         & F.col("lead_time_days").isNotNull())
        return (delivered.groupBy("order_month", "supplier_id")
                .agg(F.count(F.lit(1)).alias("total_shipments"), F.count_if("otif_erp").alias("otif_count"))
                .withColumn("otif_rate", pct("otif_count", "total_shipments", 2)))

    def late_warnings(self) -> DataFrame:
        """Shipments under way that their carrier expects after the customer's promised date.

        A warning is gone as soon as a newer version of its shipment is delivered or expected in time.
        """
        days = F.datediff("carrier_eta", "promised_delivery_date")
        return (self.current().filter("delivery_date is null and order_status = 'SHIPPED'")
                .withColumn("expected_days_late", days).filter("expected_days_late > 0")
                .select("shipment_id", "order_id", "customer_id", "plant_id", "supplier_id", "promised_delivery_date",
                        "carrier_eta", "expected_days_late",
                        (F.col("quantity_shipped") * F.col("unit_price")).cast("decimal(38,2)").alias("value")))


def run_shipment_scoring(spark: SparkSession, source_dir: str, orders: DataFrame, root: str,
                         glob: str | None = None, files_per_trigger: int | None = None) -> ShipmentScoring:
    """Process every shipment file available in ``source_dir``; resumable from ``root``."""
    # Current orders are resolved once per run (a reliable checkpoint), not
    # once per micro-batch.
    handler = ShipmentScoring(spark, orders.checkpoint(), f"{root}/state")
    handler.score_again()
    stream = file_stream(spark, source_dir, "shipments", glob, files_per_trigger)
    _run(stream, handler, f"{root}/checkpoint")
    return handler


def score_folder(spark: SparkSession, data_dir: str, root: str) -> ShipmentScoring:
    """The shipments of one data folder as a stream, with the folder's current orders."""
    orders = latest_version(read_table(spark, data_dir, "purchase_orders"), VERSIONED["purchase_orders"])
    return run_shipment_scoring(spark, data_dir, orders, root, SINGLE.format("shipments"))


def stream_shipment_scores(spark, data_dir: str, root: str | None = None) -> DataFrame:
    """Shipments scored continuously as their records arrive and change."""
    return score_folder(spark, data_dir, root or new_work_dir(spark, "stream_scores")).scores()


def stream_monthly_otif(spark, data_dir: str, root: str | None = None) -> DataFrame:
    """Monthly ERP OTIF per supplier kept current from the shipment stream."""
    return score_folder(spark, data_dir, root or new_work_dir(spark, "stream_monthly")).monthly_otif()


def stream_late_warnings(spark, data_dir: str, root: str | None = None) -> DataFrame:
    """Shipments under way that will miss the customer's promise by the carrier's own estimate."""
    return score_folder(spark, data_dir, root or new_work_dir(spark, "stream_warnings")).late_warnings()


class QuestionRouting:
    """foreachBatch handler: route each question once, keyed by question_id."""

    SCHEMA = T.StructType([T.StructField("question_id", T.LongType()),
                           T.StructField("asked_at", T.TimestampNTZType()),
                           T.StructField("intent", T.StringType())])

    def __init__(self, spark: SparkSession, root: str):
        self.routed = VersionedTable(spark, f"{root}/routed", "question_id", self.SCHEMA, version="asked_at")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.routed.merge(batch.select("question_id", "asked_at",
                                       intent_of(F.col("question_text")).alias("intent")))

    def result(self) -> DataFrame:
        return self.routed.read().select("question_id", "intent")


def run_question_routing(spark: SparkSession, source_dir: str, root: str,
                         glob: str | None = None, files_per_trigger: int | None = None
                         ) -> QuestionRouting:
    handler = QuestionRouting(spark, f"{root}/state")
    _run(file_stream(spark, source_dir, "questions", glob, files_per_trigger), handler,
         f"{root}/checkpoint")
    return handler


def stream_question_routing(spark, data_dir: str, root: str | None = None) -> DataFrame:
    """Questions routed to metric intents as they are asked, one row per question."""
    root = root or new_work_dir(spark, "stream_questions")
    return run_question_routing(spark, data_dir, root, glob=SINGLE.format("questions")).result()
