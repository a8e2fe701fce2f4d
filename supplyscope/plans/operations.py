"""Worklists for planners: why deliveries were late, which overdue orders to chase, which
parts are missing and which plants receive more than they can handle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.functions.rates import pct
from supplyscope.operators.joins import join_dimension
from supplyscope.operators.numbering import number_rows
from supplyscope.plans.facts import DEFAULT_AS_OF, order_risk_from, order_value
from supplyscope.sources.inputs import Inputs


def deliveries(inputs: Inputs, *columns: str) -> DataFrame:
    """Arrived shipments of delivered orders with the chosen columns of the order."""
    orders = inputs.orders.filter("order_status = 'DELIVERED'").select("order_id", *columns)
    return inputs.shipments.filter("delivery_date is not null").join(orders, "order_id")


def delay_causes_of(inputs: Inputs) -> DataFrame:
    """Days late per supplier and carrier, split by who missed their own date.

    The carrier answers for days after its ETA, the supplier for days after its commitment
    as far as any are left. The rest was planned too late from the start.
    """
    rows = deliveries(inputs, "supplier_id", "promised_delivery_date", "supplier_commitment_date")

    def part(days: F.Column, most: F.Column) -> F.Column:
        return F.greatest(F.lit(0), F.least(most, F.coalesce(days, F.lit(0))))

    late = F.datediff("delivery_date", "promised_delivery_date")
    carrier = part(F.datediff("delivery_date", "carrier_eta"), F.col("late"))
    supplier = part(F.datediff("ship_date", "supplier_commitment_date"), F.col("late") - F.col("by_carrier"))
    kept = (F.col("delivery_date") <= F.col("carrier_eta")) & (F.col("ship_date") <= F.col("supplier_commitment_date"))
    split = (rows.withColumn("late", late).filter("late > 0").withColumn("by_carrier", carrier)
             .withColumn("by_supplier", supplier))
    return split.groupBy("supplier_id", F.lower(F.trim("carrier")).alias("carrier")).agg(
        F.count(F.lit(1)).alias("late_shipments"), F.sum("late").alias("days_late"),
        F.sum("by_carrier").alias("carrier_days"), F.sum("by_supplier").alias("supplier_days"),
        F.sum(F.col("late") - F.col("by_carrier") - F.col("by_supplier")).alias("plan_days"),
        F.count_if(kept).alias("all_kept"))


def delay_causes(spark, data_dir: str) -> DataFrame:
    """Why deliveries missed the customer's promise."""
    return delay_causes_of(Inputs(spark, data_dir))


def best_suppliers(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Who has delivered each part (``part_id``, ``supplier_id``), and per part how many
    suppliers there are and its two most punctual ones.

    Two are enough to name the best one beside any given supplier.
    """
    good = ((F.col("delivery_date") <= F.col("promised_delivery_date"))
            & (F.col("quantity_shipped") >= F.col("quantity_ordered")))
    counts = (deliveries(inputs, "supplier_id", "part_id", "promised_delivery_date", "quantity_ordered")
              .groupBy("supplier_id", "part_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(good).alias("good")))
    otif = counts.groupBy("supplier_id").agg(pct(F.sum("good"), F.sum("n"), 2).alias("otif"))
    known = otif.join(inputs.suppliers.select("supplier_id"), "supplier_id", "left_semi")
    able = counts.select("part_id", "supplier_id").join(known, "supplier_id")
    order = Window.partitionBy("part_id").orderBy(F.col("otif").desc(), "supplier_id")
    top = able.withColumn("place", F.row_number().over(order)).filter("place <= 2").groupBy("part_id").agg(*[
        F.max(F.when(F.col("place") == k, F.struct("supplier_id", "otif"))).alias(name)
        for k, name in ((1, "first"), (2, "second"))])
    return able.select("part_id", "supplier_id"), top.join(
        able.groupBy("part_id").agg(F.count(F.lit(1)).alias("suppliers")), "part_id")


def expedite_list_of(inputs: Inputs, as_of: dt.date) -> DataFrame:
    """Overdue open orders, most urgent first, each with the best other supplier of its part."""
    overdue = inputs.orders.filter((F.col("order_status") == "OPEN") & (F.col("promised_delivery_date") < F.lit(as_of))) \
                    .select("order_id", "supplier_id", "part_id", "customer_id", order_value().alias("order_value"))
    rows = join_dimension(overdue, inputs.customers.select("customer_id", "segment"), "customer_id",
                          inputs.stored_rows("customers"))
    rows = join_dimension(rows, inputs.parts.select("part_id", "criticality"), "part_id", inputs.stored_rows("parts"))
    able, top = best_suppliers(inputs)
    rows = (rows.join(able.withColumn("own", F.lit(1)), ["part_id", "supplier_id"], "left").join(top, "part_id", "left"))
    best = F.when(F.col("first.supplier_id") == F.col("supplier_id"), F.col("second")).otherwise(F.col("first"))
    urgency = F.coalesce(F.array_position(F.array(*map(F.lit, ["LOW", "MEDIUM", "HIGH"])), F.col("criticality")), F.lit(0))
    placed = number_rows(
        rows.select("order_id", "supplier_id", "part_id", "customer_id", "order_value",
                    F.coalesce(F.col("segment") == "Enterprise", F.lit(False)).alias("_enterprise"),
                    urgency.alias("_urgency"),
                    (F.coalesce("suppliers", F.lit(0)) - F.coalesce("own", F.lit(0))).alias("alternatives"),
                    best.alias("_best")),
        F.col("_enterprise").desc(), F.col("_urgency").desc(), F.col("order_value").desc(), "order_id")
    return placed.select(
        (F.col("number") + 1).cast("int").alias("priority"), "order_id", "supplier_id", "part_id", "customer_id",
        "order_value", "alternatives", F.col("_best.supplier_id").alias("best_supplier_id"),
        F.col("_best.otif").alias("best_otif"))


def expedite_list(spark, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Which overdue orders to chase first, and who else could deliver the part."""
    return expedite_list_of(Inputs(spark, data_dir), as_of)


def part_shortages_of(inputs: Inputs, as_of: dt.date) -> DataFrame:
    """Parts of short-shipped and overdue orders with missing units and the orders' value."""
    risky = order_risk_from(inputs.orders, inputs.shipments, as_of).filter("is_short_shipped or is_overdue_open")
    missing = F.greatest(F.col("quantity_ordered") - F.col("total_shipped"), F.lit(0))
    agg = risky.groupBy("part_id").agg(
        F.count_if("is_short_shipped").alias("short_orders"), F.count_if("is_overdue_open").alias("overdue_orders"),
        F.sum(missing).cast("bigint").alias("missing_units"),
        F.sum("order_value").cast("decimal(38,2)").alias("revenue_at_risk"))
    named = join_dimension(agg, inputs.parts.select("part_id", "part_name", "category", "criticality"), "part_id",
                           inputs.stored_rows("parts"))
    return named.select("part_id", "part_name", "category", "criticality", "short_orders", "overdue_orders",
                        "missing_units", "revenue_at_risk",
                        F.coalesce(F.col("criticality") == "HIGH", F.lit(False)).alias("is_alert"))


def part_shortages(spark, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Missing parts with the units and revenue affected; highly critical ones raise an alert."""
    return part_shortages_of(Inputs(spark, data_dir), as_of)


def plant_overload_of(inputs: Inputs) -> DataFrame:
    """Units received per plant and day against capacity, and the backlog at the end of the day.

    The backlog is the largest surplus of any run of days that ends today, or 0: units
    received since a delivery day less the capacity of all days since. With running sums that takes
    one pass over the plant's days instead of a simulation day by day.
    """
    received = deliveries(inputs, "plant_id").groupBy("plant_id", "delivery_date").agg(
        F.sum("quantity_shipped").cast("bigint").alias("received_units"))
    rows = join_dimension(received, inputs.plants.select("plant_id", "plant_name", "capacity_units_per_day"),
                          "plant_id", inputs.stored_rows("plants"), "inner")
    days = Window.partitionBy("plant_id").orderBy("delivery_date")
    handled = F.col("capacity_units_per_day").cast("bigint") * F.unix_date("delivery_date")
    total = F.sum("received_units").over(days)
    rows = rows.withColumn("_ahead", total - F.col("received_units") - handled).withColumn("_total", total - handled)
    surplus = F.col("_total") - F.col("capacity_units_per_day") - F.min("_ahead").over(days)
    return rows.select("plant_id", "plant_name", "delivery_date", "received_units",
                       pct("received_units", "capacity_units_per_day", 1).alias("utilization_pct"),
                       F.greatest(surplus, F.lit(0)).alias("backlog_units"))


def plant_overload(spark, data_dir: str) -> DataFrame:
    """Plants that receive more than they can handle, and the backlog that builds up."""
    return plant_overload_of(Inputs(spark, data_dir))
