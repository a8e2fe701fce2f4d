"""Reports on carriers and suppliers that need more than the monthly marts: how carriers
keep their own dates, what a supplier's failure would stop, and which delivery promises
past deliveries would have kept."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.functions.rates import pct
from supplyscope.sources.inputs import Inputs


def deliveries_of(inputs: Inputs) -> DataFrame:
    """Delivered shipments of delivered orders, with the dates and quantities of both."""
    orders = inputs.orders.filter("order_status = 'DELIVERED'").select(
        "order_id", "supplier_id", "order_date", "promised_delivery_date", "quantity_ordered")
    return (inputs.shipments.filter("delivery_date is not null")
            .select("order_id", "carrier", "carrier_eta", "delivery_date", "quantity_shipped",
                    "shipping_cost").join(orders, "order_id"))


def carrier_scorecard_of(inputs: Inputs) -> DataFrame:
    """One row per carrier; case and outer blanks of its name don't matter."""
    met_eta = F.col("delivery_date") <= F.col("carrier_eta")
    agg = deliveries_of(inputs).groupBy(F.lower(F.trim("carrier")).alias("carrier")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(met_eta).alias("_on_time"),
        F.count_if(met_eta & (F.col("quantity_shipped") >= F.col("quantity_ordered"))).alias("_otif"),
        F.count_if(met_eta & (F.col("delivery_date") > F.col("promised_delivery_date")))
         .alias("eta_met_promise_missed"),
        F.avg(F.datediff("delivery_date", "carrier_eta")).alias("mean_delay_days"),
        F.sum("shipping_cost").cast("double").alias("_cost"),
        F.sum("quantity_shipped").alias("_units"))
    return agg.select(
        "carrier", "shipments", pct("_on_time", "shipments", 2).alias("on_time_rate"),
        pct("_otif", "shipments", 2).alias("otif_rate"), "eta_met_promise_missed", "mean_delay_days",
        F.when(F.col("_units") != 0, F.col("_cost") / F.col("_units")).alias("cost_per_unit"))


def carrier_scorecard(spark, data_dir: str) -> DataFrame:
    """Carriers compared by punctuality, completeness, delay and cost per unit."""
    return carrier_scorecard_of(Inputs(spark, data_dir))


def supplier_outage_impact_of(inputs: Inputs) -> DataFrame:
    """Per supplier: its open orders, who waits for them, and parts only it delivers."""
    known = inputs.suppliers.select("supplier_id", "supplier_name", F.col("region").alias("supplier_region"))
    live = (inputs.orders.filter(F.col("order_status").isin("OPEN", "SHIPPED", "DELIVERED"))
            .select("supplier_id", "part_id", "plant_id", "customer_id", "order_status",
                    (F.col("quantity_ordered") * F.col("unit_price")).alias("value"))
            .join(known.select("supplier_id"), "supplier_id", "left_semi"))
    is_open = F.col("order_status") == "OPEN"
    by_part = live.groupBy("supplier_id", "part_id").agg(
        F.count_if(is_open).alias("open"), F.sum(F.when(is_open, F.col("value"))).alias("value"))
    # One row per supplier of a part by now, so a part in many orders is a small group.
    alone = F.count(F.lit(1)).over(Window.partitionBy("part_id")) == 1
    parts = by_part.withColumn("alone", alone).groupBy("supplier_id").agg(
        F.sum("open").alias("open_orders"), F.sum("value").alias("open_value"),
        F.count_if("alone").alias("sole_source_parts"),
        F.sum(F.when(F.col("alone"), F.col("value"))).alias("sole_source_value"))
    waiting = live.filter(is_open).groupBy("supplier_id").agg(
        F.countDistinct("plant_id").alias("plants"), F.countDistinct("customer_id").alias("customers"))

    def filled(name: str, kind: str = "bigint") -> F.Column:
        return F.coalesce(F.col(name).cast(kind), F.lit(0).cast(kind)).alias(name)

    return (known.join(parts, "supplier_id", "left").join(waiting, "supplier_id", "left")
            .select("supplier_id", "supplier_name", "supplier_region", filled("open_orders"),
                    filled("open_value", "decimal(38,2)"), filled("plants"), filled("customers"),
                    filled("sole_source_parts"), filled("sole_source_value", "decimal(38,2)")))


def supplier_outage_impact(spark, data_dir: str) -> DataFrame:
    """What stops if a supplier fails."""
    return supplier_outage_impact_of(Inputs(spark, data_dir))


def promise_calibration_of(inputs: Inputs, split: dt.date, target: int) -> DataFrame:
    """Per supplier: the promise in days that ``target`` percent of its deliveries before
    ``split`` would have kept, and how it and the actual promises fare afterwards.

    Shipments are first counted per supplier and lead day, which leaves small groups.
    """
    past = F.col("order_date") < F.lit(split)
    on_time = F.col("delivery_date") <= F.col("promised_delivery_date")
    days = deliveries_of(inputs).groupBy(
        "supplier_id", F.datediff("delivery_date", "order_date").alias("lead")).agg(
        F.count_if(past).alias("past"), F.count_if(~past).alias("later"),
        F.count_if(~past & on_time).alias("on_time"))
    supplier = Window.partitionBy("supplier_id")
    so_far = F.sum("past").over(supplier.orderBy("lead"))
    enough = (so_far * 100 >= F.sum("past").over(supplier) * F.lit(target)) & (so_far > 0)
    days = (days.withColumn("enough", enough)
            .withColumn("promise_days", F.min(F.when(F.col("enough"), F.col("lead"))).over(supplier)))
    agg = days.groupBy("supplier_id", "promise_days").agg(
        F.sum("past").alias("history_shipments"), F.sum("later").alias("test_shipments"),
        F.sum(F.when(F.col("lead") <= F.col("promise_days"), F.col("later")).otherwise(0)).alias("_kept"),
        F.sum("on_time").alias("_on_time"))
    return agg.filter("history_shipments > 0").select(
        "supplier_id", "history_shipments", "promise_days", "test_shipments",
        pct("_kept", "test_shipments", 2).alias("kept_rate"),
        pct("_on_time", "test_shipments", 2).alias("current_rate"))


def promise_calibration(spark, data_dir: str, split: dt.date = dt.date(2025, 7, 1),
                        target: int = 95) -> DataFrame:
    """Delivery promises that past deliveries would have kept, tested on later orders."""
    return promise_calibration_of(Inputs(spark, data_dir), split, target)
