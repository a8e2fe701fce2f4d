"""Fact scoring: shipments scored under the three on-time definitions, and the
order-grain fulfilment and risk facts.

Orders and shipments are joined once on ``order_id``. Both sides are shuffled
on that key (after their current-version aggregation, which is keyed on the
same id), so every aggregate that groups by ``order_id`` afterwards reuses the
partitioning without another exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscope.operators.joins import join_dimension
from supplyscope.sources.inputs import Inputs

DEFAULT_AS_OF = dt.date(2026, 1, 1)

ORDER_COLUMNS = ["order_id", "supplier_id", "plant_id", "customer_id", "order_date",
                 "promised_delivery_date", "supplier_commitment_date",
                 "quantity_ordered", "unit_price", "order_status"]

SHIPMENT_COLUMNS = ["shipment_id", "order_id", "ship_date", "carrier_eta", "delivery_date",
                    "quantity_shipped", "carrier"]

SCORE_COLUMNS = ["shipment_id", "order_id", "supplier_id", "plant_id", "customer_id",
                 "order_month", "order_status", "on_time_erp", "on_time_logistics",
                 "on_time_supplier", "in_full", "otif_erp", "otif_logistics",
                 "otif_supplier", "conflicted", "lead_time_days"]


def _true(cond: Column) -> Column:
    """A comparison that involves null counts as false."""
    return F.coalesce(cond, F.lit(False))


def month_of(c: str | Column) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "MM")


def with_month(orders: DataFrame) -> DataFrame:
    """Order rows with their month, unless they carry it already."""
    return orders if "order_month" in orders.columns else orders.withColumn("order_month", month_of("order_date"))


def orders_with_customer(inputs: Inputs) -> DataFrame:
    """Current orders with the customer segment and country used as mart keys."""
    cust = inputs.customers.select(
        "customer_id",
        F.col("segment").alias("customer_segment"),
        F.col("country").alias("customer_country"))
    return join_dimension(inputs.newest("purchase_orders", ORDER_COLUMNS), cust, "customer_id",
                          inputs.stored_rows("customers"))


def orders_with_shipments(inputs: Inputs) -> DataFrame:
    """Current orders with customer keys, month, shipment totals and the list of their shipments.

    Orders without shipments have null there. Every fact follows from these rows alone,
    so the two tables are joined once for all of them.
    """
    rest = [c for c in SHIPMENT_COLUMNS if c != "order_id"]
    # Dealt by order first: combining the few shipments of an order before would save nothing.
    packed = (inputs.newest("shipments", SHIPMENT_COLUMNS).filter("order_id is not null")
              .repartition("order_id").groupBy("order_id")
              .agg(*shipment_totals(), F.collect_list(F.struct(*rest)).alias("shipments")))
    return with_month(orders_with_customer(inputs).join(packed, "order_id", "left"))


# Each order has one shipment of either mark, so orders are counted without comparing their ids.
ORDER_MARKS = ["first_shipment", "first_arrival"]


def scores_of(orders: DataFrame) -> DataFrame:
    """Scored shipments from ``orders_with_shipments``, with ``ORDER_MARKS``."""
    totals = ["shipments", "shipment_count", "total_shipped", "latest_delivery_date"]
    arrivals = F.col("shipments.delivery_date")
    rows = orders.select(*[c for c in orders.columns if c not in totals],
                         F.array_position(arrivals, F.array_min(arrivals)).alias("_first"),
                         F.posexplode("shipments").alias("_at", "_shipment"))
    return with_scores(rows.select(
        "*", "_shipment.*", (F.col("_at") == 0).alias("first_shipment"),
        (F.col("_at") + 1 == F.col("_first")).alias("first_arrival")).drop("_first", "_at", "_shipment"))


def score_shipments(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Shipments joined to their order with every per-shipment flag.

    ``orders`` carries the order columns (plus any extra keys to keep);
    ``shipments`` the current shipment rows.
    """
    return with_scores(shipments.select(*SHIPMENT_COLUMNS).join(orders, "order_id", "inner"))


def with_scores(joined: DataFrame) -> DataFrame:
    """Joined orders and shipments with every per-shipment flag, lead days and order month."""
    erp = _true(F.col("delivery_date") <= F.col("promised_delivery_date"))
    log = _true(F.col("delivery_date") <= F.col("carrier_eta"))
    sup = _true(F.col("ship_date") <= F.col("supplier_commitment_date"))
    full = _true(F.col("quantity_shipped") >= F.col("quantity_ordered"))
    return with_month(joined).select(
        "*", erp.alias("on_time_erp"), log.alias("on_time_logistics"),
        sup.alias("on_time_supplier"), full.alias("in_full"),
        (erp & full).alias("otif_erp"), (log & full).alias("otif_logistics"),
        (sup & full).alias("otif_supplier"), ((erp != log) | (erp != sup)).alias("conflicted"),
        F.datediff("delivery_date", "order_date").alias("lead_time_days"))


def scored_for_marts(inputs: Inputs) -> DataFrame:
    """Scored shipments carrying the customer keys and carrier the marts group by."""
    return score_shipments(orders_with_customer(inputs), inputs.shipments)


def shipment_scores_from(inputs: Inputs) -> DataFrame:
    orders = inputs.orders.select(*ORDER_COLUMNS)
    return score_shipments(orders, inputs.shipments).select(*SCORE_COLUMNS)


def write_shipment_scores(inputs: Inputs, out_dir: str) -> DataFrame:
    """Write the scored shipments as a table partitioned by order month and
    return it read back (month filters then prune whole folders)."""
    scores = shipment_scores_from(inputs)
    # Rebalancing gives each month a few files of full size instead of one per task.
    scores.hint("rebalance", "order_month").write.partitionBy("order_month").parquet(out_dir)
    return inputs.spark.read.schema(scores.schema).parquet(out_dir).select(*SCORE_COLUMNS)


def shipment_scores(spark, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every current shipment matched to its current order, scored once and
    stored as a reusable table partitioned by order month.

    Three on-time verdicts (ERP promise, carrier ETA, supplier commitment),
    in-full, the three OTIF flags, whether the on-time verdicts disagree and
    the order-to-delivery lead days.
    """
    from supplyscope.session import new_work_dir
    target = out_dir or f"{new_work_dir(spark, 'shipment_scores')}/shipment_scores"
    return write_shipment_scores(Inputs(spark, data_dir), target)


def shipment_totals() -> list[Column]:
    return [F.count(F.lit(1)).alias("shipment_count"),
            F.sum("quantity_shipped").cast("bigint").alias("total_shipped"),
            F.max("delivery_date").alias("latest_delivery_date")]


def _shipments_per_order(shipments: DataFrame) -> DataFrame:
    return shipments.groupBy("order_id").agg(*shipment_totals())


def order_fill_from(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Order-grain fulfilment over SHIPPED/DELIVERED orders that have shipments.

    Shipments are summed per order before the join, so the join reads one
    row per order on each side.
    """
    return fill_of(orders.join(_shipments_per_order(shipments), "order_id", "inner"))


def fill_of(orders: DataFrame) -> DataFrame:
    """Fulfilment of orders that carry their shipment totals; those without shipments are left out."""
    o = orders.filter(F.col("order_status").isin("SHIPPED", "DELIVERED") & F.col("shipment_count").isNotNull())
    shortfall = F.col("quantity_ordered").cast("bigint") - F.col("total_shipped")
    return with_month(o.drop("latest_delivery_date", "shipments")).select(
        "*",
        (F.col("total_shipped") >= F.col("quantity_ordered")).alias("is_fully_filled"),
        F.greatest(shortfall, F.lit(0).cast("bigint")).alias("shortfall_qty"))


ORDER_FILL_COLUMNS = ["order_id", "supplier_id", "plant_id", "customer_id", "order_month",
                      "quantity_ordered", "unit_price", "total_shipped", "shipment_count",
                      "is_fully_filled", "shortfall_qty"]


def order_fill(spark, data_dir: str) -> DataFrame:
    """Per order: units shipped over all split shipments, shipment count,
    whether the order was filled completely and the unit shortfall."""
    inp = Inputs(spark, data_dir)
    return order_fill_from(inp.orders, inp.shipments).select(*ORDER_FILL_COLUMNS)


def order_value() -> Column:
    return (F.col("quantity_ordered") * F.col("unit_price")).cast("decimal(38,2)")


def risk_flags(shipped: Column, as_of: dt.date) -> tuple[Column, Column, Column]:
    """Late, short and overdue, of an order with ``latest_delivery_date`` and ``shipped`` units."""
    status = F.col("order_status")
    return (_true((status == "DELIVERED")
                  & (F.col("latest_delivery_date") > F.col("promised_delivery_date"))),
            _true(status.isin("SHIPPED", "DELIVERED") & (shipped < F.col("quantity_ordered"))),
            _true((status == "OPEN") & (F.lit(as_of) > F.col("promised_delivery_date"))))


def order_risk_from(orders: DataFrame, shipments: DataFrame,
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Order-grain risk flags; each order keeps its row even without shipments."""
    return risk_of(orders.join(_shipments_per_order(shipments), "order_id", "left"), as_of)


def risk_of(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Risk flags of orders that carry their shipment totals."""
    o = with_month(orders.filter(F.col("order_status").isin("OPEN", "SHIPPED", "DELIVERED")))
    shipped = F.coalesce(F.col("total_shipped"), F.lit(0).cast("bigint"))
    late, short, overdue = risk_flags(shipped, as_of)
    rest = [c for c in o.columns if c not in ("shipment_count", "total_shipped", "shipments")]
    return o.select(
        *rest, order_value().alias("order_value"),
        F.coalesce(F.col("shipment_count"), F.lit(0).cast("bigint")).alias("shipment_count"),
        shipped.alias("total_shipped"), late.alias("is_late_delivery"),
        short.alias("is_short_shipped"), overdue.alias("is_overdue_open"),
        (late | short | overdue).alias("is_at_risk"))


ORDER_RISK_COLUMNS = ["order_id", "supplier_id", "plant_id", "customer_id", "order_month",
                      "order_status", "order_value", "shipment_count", "total_shipped",
                      "latest_delivery_date", "is_late_delivery", "is_short_shipped",
                      "is_overdue_open", "is_at_risk"]


def order_risk(spark, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per order as of a date: late delivery, short shipment, overdue while
    open, and whether any of them holds."""
    inp = Inputs(spark, data_dir)
    return order_risk_from(inp.orders, inp.shipments, as_of).select(*ORDER_RISK_COLUMNS)
