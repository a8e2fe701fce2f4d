"""The seven monthly marts.

Grain: order month x supplier x plant x customer segment x customer country
(the logistics mart adds the carrier). Each mart aggregates on ids first and
attaches supplier and plant attributes afterwards: the dimension join then reads
one row per mart group instead of one per shipment, and since current
dimension rows are unique per id the result is the same.

Every count is additive over the grain except ``total_orders`` of the
logistics mart, where the carrier can split one order across groups.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyscope.functions.rates import count_pct, pct, ratio, round_half_up
from supplyscope.operators.joins import join_dimension
from supplyscope.plans.facts import (DEFAULT_AS_OF, SHIPMENT_COLUMNS, fill_of, order_fill_from, order_risk_from,
                                     order_value, orders_with_customer, orders_with_shipments, risk_flags,
                                     risk_of, scored_for_marts, scores_of, with_scores)
from supplyscope.session import checkpoint_root
from supplyscope.sources.buckets import read_buckets, write_buckets
from supplyscope.sources.inputs import Inputs

KEYS = ["order_month", "supplier_id", "plant_id", "customer_segment", "customer_country"]

SUPPLIER_ATTRS = ["supplier_name", "supplier_country", "supplier_region"]
PLANT_ATTRS = ["plant_name", "plant_country", "plant_region"]
ORDER_IDS = ["supplier_id", "plant_id", "customer_id"]

OTIF_METRIC_NAME = "On-Time In-Full"

MART_NAMES = ["mart_erp_otif", "mart_logistics_otif", "mart_supplier_otif",
              "mart_canonical_otif", "mart_lead_time", "mart_fill_rate",
              "mart_revenue_at_risk"]


# Gathered orders lie together by month and by one of several groups of suppliers. There are
# as many groups as keep the orders of all months at this number per group.
SUPPLIER_GROUP = "supplier_group"
ORDERS_PER_GROUP = 4_000_000


def _delivered(scored: DataFrame) -> DataFrame:
    return scored.filter((F.col("order_status") == "DELIVERED")
                         & F.col("delivery_date").isNotNull())


def _count_true(c: str) -> F.Column:
    return F.count_if(F.col(c)).cast("bigint")


def attach_names(inputs: Inputs, agg: DataFrame, with_reliability: bool) -> DataFrame:
    """Attach supplier and plant attributes to an aggregated mart by id."""
    sup_cols = [F.col("supplier_name"), F.col("country").alias("supplier_country"),
                F.col("region").alias("supplier_region")]
    if with_reliability:
        sup_cols.append(F.col("reliability_score"))
    sup = inputs.suppliers.select("supplier_id", *sup_cols)
    plant = inputs.plants.select("plant_id", F.col("plant_name"),
                                 F.col("country").alias("plant_country"),
                                 F.col("region").alias("plant_region"))
    out = join_dimension(agg, sup, "supplier_id", inputs.stored_rows("suppliers"))
    return join_dimension(out, plant, "plant_id", inputs.stored_rows("plants"))


def _order_count(scored: DataFrame, keys: list[str], mark: str) -> Column:
    """Number of orders; ``mark`` tells one shipment of each, if the rows have it.

    Keys taken from shipments can split an order, which then counts in each group.
    """
    whole = mark in scored.columns and not set(keys) & set(SHIPMENT_COLUMNS)
    return _count_true(mark) if whole else F.countDistinct("order_id")


def _otif_measures(scored: DataFrame, keys: list[str], on_time: str, otif: str,
                   mark: str = "first_arrival") -> DataFrame:
    agg = scored.groupBy(*keys).agg(
        _order_count(scored, keys, mark).alias("total_orders"),
        F.count(F.lit(1)).alias("total_shipments"),
        _count_true(on_time).alias("on_time_count"),
        _count_true("in_full").alias("in_full_count"),
        _count_true(otif).alias("otif_count"))
    return agg.select(
        "*", count_pct("on_time_count", "total_shipments", 2).alias("on_time_rate"),
        count_pct("in_full_count", "total_shipments", 2).alias("in_full_rate"),
        count_pct("otif_count", "total_shipments", 2).alias("otif_rate"))


def lead_time_counts(scored: DataFrame, keys: tuple[str, ...] = tuple(KEYS)) -> DataFrame:
    """Delivered shipments per mart group and lead day: small counts from which the lead-time
    figures of any coarser grain follow exactly.

    ``orders`` counts each order once, at its shortest lead time, so it can be summed too.
    """
    if "first_arrival" in scored.columns:
        return _delivered(scored).groupBy(*keys, "lead_time_days").agg(
            F.count(F.lit(1)).alias("shipments"),
            F.count_if(F.col("first_arrival") & F.col("lead_time_days").isNotNull()).alias("orders"))
    per_order = _delivered(scored).groupBy("order_id", *keys, "lead_time_days").agg(
        F.count(F.lit(1)).alias("shipments"))
    shortest = F.min("lead_time_days").over(Window.partitionBy("order_id", *keys))
    return (per_order.withColumn("_first", F.col("lead_time_days") == shortest)
            .groupBy(*keys, "lead_time_days")
            .agg(F.sum("shipments").alias("shipments"), F.count_if("_first").alias("orders")))


def lead_time_figures(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Mean, median, 95th percentile, range and spread of lead days per ``keys`` from the counts."""
    lead, n = F.col("lead_time_days"), F.col("shipments")
    exact = lead.cast("decimal(10,0)") * n
    agg = counts.groupBy(*keys).agg(
        F.sum("orders").alias("total_orders"), F.sum(n).alias("total_shipments"),
        F.sum(exact).cast("decimal(38,0)").alias("_sum"),
        F.sum(exact * lead).cast("decimal(38,0)").alias("_squares"),
        F.percentile(lead, 0.5, n).alias("_median"), F.percentile(lead, 0.95, n).alias("_p95"),
        F.min(lead).alias("min_lead_time_days"), F.max(lead).alias("max_lead_time_days"))
    total = F.col("total_shipments")
    apart = (total * F.col("_squares") - F.col("_sum") * F.col("_sum")).cast("double")
    deviation = F.when(total > 1, F.sqrt(apart / (total.cast("double") * (total - 1))))
    return agg.select(
        *keys, "total_orders", "total_shipments",
        round_half_up(ratio("_sum", total, 1.0), 1).alias("avg_lead_time_days"),
        round_half_up("_median", 1).alias("median_lead_time_days"),
        "min_lead_time_days", "max_lead_time_days",
        round_half_up("_p95", 1).alias("p95_lead_time_days"),
        round_half_up(deviation, 1).alias("stddev_lead_time_days"))


# What the headline KPIs divide and sum, and the mart columns that hold it.
KPI_SOURCES = {
    "mart_erp_otif": {"erp_passed": "otif_count", "delivered": "total_shipments"},
    "mart_logistics_otif": {"logistics_passed": "otif_count"},
    "mart_supplier_otif": {"supplier_passed": "otif_count", "sent": "total_shipments"},
    "mart_canonical_otif": {"conflicted": "conflicted_shipments", "governed": "total_shipments"},
    "mart_lead_time": {"lead_days": "avg_lead_time_days * total_shipments"},
    "mart_fill_rate": {"qty_ordered": "total_qty_ordered", "qty_shipped": "total_qty_shipped"},
    "mart_revenue_at_risk": {"orders": "total_orders", "revenue_at_risk": "revenue_at_risk",
                             "total_order_value": "total_order_value"},
}


def named_values(tables: dict[str, DataFrame]) -> DataFrame:
    """``column_name`` and ``value`` of the distinct values of one column from each table."""
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("column_name"), F.col(name).alias("value")).distinct()
        for name, df in tables.items()])


def kpi_rows_of(marts) -> DataFrame:
    """Rows of all seven marts with what the headline KPIs sum, each under its own name."""
    keys = ["order_month", "supplier_id", "supplier_name", "supplier_region", "plant_id", "plant_name",
            "customer_segment", "customer_country"]
    rows = [marts.by_name(mart).select(*keys, *[F.expr(text).alias(name) for name, text in wanted.items()])
            for mart, wanted in KPI_SOURCES.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)


def canonical_otif_row(registry: DataFrame) -> DataFrame:
    """The one canonical OTIF definition: smallest metric_id among canonical rows.

    Always a single aggregate row; its fields are null when no row is canonical.
    """
    canon = registry.filter((F.col("metric_name") == OTIF_METRIC_NAME)
                            & F.col("is_canonical"))
    packed = F.struct("metric_id", "metric_variant", "owner_team")
    return canon.agg(F.min_by(packed, F.col("metric_id")).alias("c")).select(
        F.col("c.metric_id").alias("canonical_metric_id"),
        F.col("c.metric_variant").alias("canonical_definition"),
        F.col("c.owner_team").alias("canonical_owner"))


@dataclass
class MartSet:
    """The seven marts of one input folder, built lazily from the current tables.

    ``scored`` (shipment grain) and the order-grain facts are shared by the
    marts that need them; a job that materialises several marts should
    persist or write them once (see ``refresh``).
    """

    inputs: Inputs
    as_of: dt.date = DEFAULT_AS_OF
    # Further columns by which the rows are grouped, each fixed by the keys of a mart.
    groups: tuple[str, ...] = ()

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> "MartSet":
        return cls(Inputs(spark, data_dir), as_of)

    def gathered(self, path: str, stored_orders: int | None = None) -> "MartSet":
        """The same marts over orders that are joined with their shipments and written to ``path`` once.

        Orders of one month and supplier group lie in one bucket, so facts and marts follow
        without moving rows, and each task writes few months. ``stored_orders`` is the
        number of order rows, if known.
        """
        spark, rows = self.inputs.spark, stored_orders or self.inputs.stored_rows("purchase_orders")
        group = F.pmod(F.hash("supplier_id"), F.lit(1 + rows // ORDERS_PER_GROUP))
        orders = orders_with_shipments(self.inputs).withColumn(SUPPLIER_GROUP, group)
        keys, buckets = ["order_month", SUPPLIER_GROUP], int(spark.conf.get("spark.sql.shuffle.partitions"))
        write_buckets(orders, path, keys, buckets)
        orders = read_buckets(spark, path, keys, buckets, orders.schema)
        marts = MartSet(self.inputs, self.as_of, (SUPPLIER_GROUP,))
        marts.__dict__ |= {"scored": scores_of(orders), "order_fill": fill_of(orders),
                           "order_risk": risk_of(orders, self.as_of)}
        return marts

    @cached_property
    def scored(self) -> DataFrame:
        return scored_for_marts(self.inputs)

    @cached_property
    def order_fill(self) -> DataFrame:
        return order_fill_from(orders_with_customer(self.inputs), self.inputs.shipments)

    @cached_property
    def order_risk(self) -> DataFrame:
        return order_risk_from(orders_with_customer(self.inputs), self.inputs.shipments,
                               self.as_of)

    @cached_property
    def order_ids(self) -> DataFrame:
        """Supplier, plant and customer of every current order, whatever its status."""
        return self.inputs.newest("purchase_orders", ORDER_IDS)

    @cached_property
    def lead_days(self) -> DataFrame:
        return lead_time_counts(self.scored, (*self.groups, *KEYS))

    @cached_property
    def filter_values(self) -> DataFrame:
        """Names of the suppliers, plants and customers with deliveries, without computing a mart."""
        arrived = self.inputs.shipments.filter("delivery_date is not null").select("order_id")
        checkpoint_root(self.inputs.spark)
        ids = (self.inputs.orders.filter("order_status = 'DELIVERED'").join(arrived, "order_id", "left_semi")
               .select("supplier_id", "plant_id", "customer_id").distinct().checkpoint())

        def known(table: str, key: str, *columns: Column) -> DataFrame:
            return join_dimension(ids.select(key).distinct(), self.inputs.current(table).select(key, *columns), key,
                                  self.inputs.stored_rows(table))

        suppliers = known("suppliers", "supplier_id", F.col("supplier_name"), F.col("region").alias("supplier_region"))
        return named_values({
            "supplier_name": suppliers, "supplier_region": suppliers,
            "customer_segment": known("customers", "customer_id", F.col("segment").alias("customer_segment")),
            "plant_name": known("plants", "plant_id", F.col("plant_name"))})

    @cached_property
    def kpi_rows(self) -> DataFrame:
        """What the headline KPIs divide and sum, per mart group, as ``kpi_rows_of`` gives it.

        Orders and shipments are joined once for all seven marts. The first aggregate
        is by order, which keeps the join's partitioning and yields the order-level facts.
        """
        status, shipped = F.col("order_status"), F.col("shipment_id").isNotNull()
        orders = orders_with_customer(self.inputs).filter(status.isin("OPEN", "SHIPPED", "DELIVERED"))
        rows = with_scores(orders.join(self.inputs.shipments.select(*SHIPMENT_COLUMNS), "order_id", "left"))
        delivered = (status == "DELIVERED") & F.col("delivery_date").isNotNull()
        sent = status.isin("SHIPPED", "DELIVERED") & shipped
        per_order = rows.groupBy("order_id", *KEYS, "order_status", "promised_delivery_date",
                                 "quantity_ordered", "unit_price").agg(
            F.count_if(delivered).alias("delivered"), F.count_if(sent).alias("sent"),
            F.count_if(delivered & F.col("otif_erp")).alias("erp_passed"),
            F.count_if(delivered & F.col("otif_logistics")).alias("logistics_passed"),
            F.count_if(sent & F.col("otif_supplier")).alias("supplier_passed"),
            F.count_if(delivered & F.col("conflicted")).alias("conflicted"),
            F.sum(F.when(delivered, F.col("lead_time_days"))).alias("lead"),
            F.coalesce(F.sum("quantity_shipped"), F.lit(0)).alias("shipped"),
            F.max("delivery_date").alias("latest_delivery_date"))
        late, short, overdue = risk_flags(F.col("shipped"), self.as_of)
        filled = F.col("sent") > 0
        sums = ["delivered", "sent", "erp_passed", "logistics_passed", "supplier_passed", "conflicted", "lead"]
        agg = per_order.groupBy(*KEYS).agg(
            *[F.sum(c).alias(c) for c in sums], F.count(F.lit(1)).alias("orders"),
            F.sum(F.when(filled, F.col("quantity_ordered"))).alias("qty_ordered"),
            F.sum(F.when(filled, F.col("shipped"))).alias("qty_shipped"),
            F.sum(F.when(late | short | overdue, order_value()).otherwise(0)).cast("decimal(38,2)")
             .alias("revenue_at_risk"),
            F.sum(order_value()).cast("decimal(38,2)").alias("total_order_value"))
        # Marts publish the mean lead time rounded, and reports weigh these means.
        mean = round_half_up(ratio("lead", "delivered", 1.0), 1)
        canon = canonical_otif_row(self.inputs.registry).select(
            F.col("canonical_metric_id").isNotNull().alias("_governed"))
        rows = agg.crossJoin(F.broadcast(canon)).select(
            "*", (mean * F.col("delivered")).alias("lead_days"),
            F.when(F.col("_governed"), F.col("delivered")).alias("governed")).withColumn(
            "conflicted", F.when(F.col("_governed"), F.col("conflicted"))).drop("_governed", "lead")
        return attach_names(self.inputs, rows, with_reliability=False)

    def measures(self, name: str, keys: list[str]) -> DataFrame:
        """The measures of a mart over any grain: ``keys``, then its own columns."""
        return getattr(self, "_" + name.removeprefix("mart_"))([*self.groups, *keys]).drop(*self.groups)

    def _mart(self, name: str, extra_keys: tuple[str, ...] = (), with_reliability: bool = True) -> DataFrame:
        """A mart at its published grain with supplier and plant attributes."""
        found = self.measures(name, [*KEYS, *extra_keys])
        return attach_names(self.inputs, found, with_reliability).select(
            "order_month", "supplier_id", *SUPPLIER_ATTRS, *["reliability_score"] * with_reliability,
            "plant_id", *PLANT_ATTRS, "customer_segment", "customer_country",
            *[c for c in found.columns if c not in KEYS])

    def _erp_otif(self, keys: list[str]) -> DataFrame:
        return _otif_measures(_delivered(self.scored), keys, "on_time_erp", "otif_erp")

    def _logistics_otif(self, keys: list[str]) -> DataFrame:
        return _otif_measures(_delivered(self.scored), keys, "on_time_logistics", "otif_logistics")

    def _supplier_otif(self, keys: list[str]) -> DataFrame:
        sent = self.scored.filter(F.col("order_status").isin("SHIPPED", "DELIVERED"))
        return _otif_measures(sent, keys, "on_time_supplier", "otif_supplier", "first_shipment")

    def _canonical_otif(self, keys: list[str]) -> DataFrame:
        canon = canonical_otif_row(self.inputs.registry).filter(
            F.col("canonical_metric_id").isNotNull())
        agg = _delivered(self.scored).groupBy(*keys).agg(
            _order_count(self.scored, keys, "first_arrival").alias("total_orders"),
            F.count(F.lit(1)).alias("total_shipments"),
            _count_true("otif_erp").alias("_otif"),
            _count_true("on_time_erp").alias("_erp"),
            _count_true("on_time_logistics").alias("_log"),
            _count_true("on_time_supplier").alias("_sup"),
            _count_true("in_full").alias("_full"),
            _count_true("conflicted").alias("conflicted_shipments"))
        n = "total_shipments"
        # A one-row relation by construction (global aggregate), safe to broadcast.
        return agg.crossJoin(F.broadcast(canon)).select(
            *keys, "canonical_metric_id", "canonical_definition", "canonical_owner",
            "total_orders", "total_shipments",
            count_pct("_otif", n, 2).alias("otif_rate_canonical"),
            count_pct("_erp", n, 2).alias("on_time_rate_erp"),
            count_pct("_log", n, 2).alias("on_time_rate_logistics"),
            count_pct("_sup", n, 2).alias("on_time_rate_supplier"),
            count_pct("_full", n, 2).alias("in_full_rate"),
            "conflicted_shipments",
            count_pct("conflicted_shipments", n, 2).alias("conflict_rate"))

    def _lead_time(self, keys: list[str]) -> DataFrame:
        return lead_time_figures(self.lead_days, keys)

    def _fill_rate(self, keys: list[str]) -> DataFrame:
        agg = self.order_fill.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("shipment_count").cast("bigint").alias("total_shipments"),
            F.sum("quantity_ordered").cast("bigint").alias("total_qty_ordered"),
            F.sum("total_shipped").cast("bigint").alias("total_qty_shipped"),
            F.sum("shortfall_qty").cast("bigint").alias("total_shortfall_qty"),
            _count_true("is_fully_filled").alias("fully_filled_orders"),
            F.sum(F.col("shortfall_qty") * F.col("unit_price"))
             .cast("decimal(38,2)").alias("shortfall_revenue"))
        return agg.select(
            *[c for c in agg.columns if c != "shortfall_revenue"],
            count_pct("total_qty_shipped", "total_qty_ordered", 2).alias("fill_rate"),
            count_pct("fully_filled_orders", "total_orders", 2).alias("perfect_order_rate"),
            "shortfall_revenue")

    def _revenue_at_risk(self, keys: list[str]) -> DataFrame:
        def value_if(flag: str) -> F.Column:
            return F.sum(F.when(F.col(flag), F.col("order_value"))
                         .otherwise(F.lit(0).cast("decimal(38,2)"))).cast("decimal(38,2)")

        agg = self.order_risk.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("order_value").cast("decimal(38,2)").alias("total_order_value"),
            _count_true("is_at_risk").alias("at_risk_orders"),
            value_if("is_at_risk").alias("revenue_at_risk"),
            _count_true("is_late_delivery").alias("late_delivery_orders"),
            value_if("is_late_delivery").alias("late_delivery_revenue"),
            _count_true("is_short_shipped").alias("short_shipped_orders"),
            value_if("is_short_shipped").alias("short_shipped_revenue"),
            _count_true("is_overdue_open").alias("overdue_open_orders"),
            value_if("is_overdue_open").alias("overdue_open_revenue"))
        return agg.select("*", count_pct("at_risk_orders", "total_orders", 2).alias("at_risk_rate"),
                          pct("revenue_at_risk", "total_order_value", 2).alias("revenue_at_risk_pct"))

    @cached_property
    def erp_otif(self) -> DataFrame:
        return self._mart("mart_erp_otif")

    @cached_property
    def logistics_otif(self) -> DataFrame:
        return self._mart("mart_logistics_otif", extra_keys=("carrier",))

    @cached_property
    def supplier_otif(self) -> DataFrame:
        return self._mart("mart_supplier_otif")

    @cached_property
    def canonical_otif(self) -> DataFrame:
        return self._mart("mart_canonical_otif")

    @cached_property
    def lead_time(self) -> DataFrame:
        return self._mart("mart_lead_time")

    @cached_property
    def fill_rate(self) -> DataFrame:
        return self._mart("mart_fill_rate", with_reliability=False)

    @cached_property
    def revenue_at_risk(self) -> DataFrame:
        return self._mart("mart_revenue_at_risk", with_reliability=False)

    def by_name(self, name: str) -> DataFrame:
        return {
            "mart_erp_otif": lambda: self.erp_otif,
            "mart_logistics_otif": lambda: self.logistics_otif,
            "mart_supplier_otif": lambda: self.supplier_otif,
            "mart_canonical_otif": lambda: self.canonical_otif,
            "mart_lead_time": lambda: self.lead_time,
            "mart_fill_rate": lambda: self.fill_rate,
            "mart_revenue_at_risk": lambda: self.revenue_at_risk,
        }[name]()


def read_stored(spark: SparkSession, build_dir: str, name: str) -> DataFrame:
    """A table of a build with its stored schema; an empty one has no data files."""
    schema = spark.read.parquet(f"{build_dir}/_schemas/{name}").schema
    return spark.read.schema(schema).parquet(f"{build_dir}/{name}").select(*schema.names)


class StoredMarts:
    """Marts read back from a build written by ``refresh_marts``.

    Offers the same attributes as ``MartSet`` so every report can run on
    stored marts (the production path) or on marts computed on the fly.
    ``inputs`` serves the few reports that also read dimensions or the registry.
    """

    def __init__(self, spark: SparkSession, build_dir: str, inputs: Inputs | None = None):
        self.spark = spark
        self.inputs = inputs
        self.build_dir = build_dir.rstrip("/")

    def summed(self, path: str) -> "StoredMarts":
        """The same marts with KPI rows summed per supplier and customer segment, written to ``path`` once.

        A dozen reports start from these few rows instead of reading all seven marts each.
        """
        keys = ["supplier_id", "supplier_name", "supplier_region", "customer_segment"]
        sums = self.kpi_rows.groupBy(*keys).agg(
            *[F.sum(c).alias(c) for wanted in KPI_SOURCES.values() for c in wanted])
        sums.write.parquet(path)
        marts = StoredMarts(self.spark, self.build_dir, self.inputs)
        marts.__dict__["kpi_rows"] = self.spark.read.schema(sums.schema).parquet(path)
        return marts

    def by_name(self, name: str) -> DataFrame:
        df = read_stored(self.spark, self.build_dir, name)
        return df.select("order_month", *[c for c in df.columns if c != "order_month"])

    @property
    def order_ids(self) -> DataFrame:
        """As in ``MartSet``, from the joined orders of the build, so no version is resolved again."""
        schema = ", ".join(f"{c} string" for c in ORDER_IDS)
        return self.spark.read.schema(schema).parquet(f"{self.build_dir}/_facts/orders")

    scored = property(lambda self: self.by_name("_facts/shipment_scores"))
    lead_days = property(lambda self: self.by_name("_facts/lead_days"))
    kpi_rows = cached_property(kpi_rows_of)
    filter_values = property(lambda self: named_values({
        name: self.erp_otif for name in ("supplier_name", "supplier_region", "customer_segment", "plant_name")}))
    order_fill = property(lambda self: self.by_name("_facts/order_fill"))
    order_risk = property(lambda self: self.by_name("_facts/order_risk"))
    erp_otif = property(lambda self: self.by_name("mart_erp_otif"))
    logistics_otif = property(lambda self: self.by_name("mart_logistics_otif"))
    supplier_otif = property(lambda self: self.by_name("mart_supplier_otif"))
    canonical_otif = property(lambda self: self.by_name("mart_canonical_otif"))
    lead_time = property(lambda self: self.by_name("mart_lead_time"))
    fill_rate = property(lambda self: self.by_name("mart_fill_rate"))
    revenue_at_risk = property(lambda self: self.by_name("mart_revenue_at_risk"))


def mart_erp_otif(spark, data_dir: str) -> DataFrame:
    """Monthly OTIF under the ERP definition (delivered by the promised date, in full)."""
    return MartSet.of(spark, data_dir).erp_otif


def mart_logistics_otif(spark, data_dir: str) -> DataFrame:
    """Monthly OTIF under the logistics definition (delivered by the carrier ETA), by carrier."""
    return MartSet.of(spark, data_dir).logistics_otif


def mart_supplier_otif(spark, data_dir: str) -> DataFrame:
    """Monthly OTIF under the supplier definition (shipped by the commitment date)."""
    return MartSet.of(spark, data_dir).supplier_otif


def mart_canonical_otif(spark, data_dir: str) -> DataFrame:
    """Monthly governed OTIF: canonical rate, all three on-time rates, conflict share."""
    return MartSet.of(spark, data_dir).canonical_otif


def mart_lead_time(spark, data_dir: str) -> DataFrame:
    """Monthly order-to-delivery lead days: mean, median, p95, spread and range."""
    return MartSet.of(spark, data_dir).lead_time


def mart_fill_rate(spark, data_dir: str) -> DataFrame:
    """Monthly fill rate at order grain with perfect-order rate and shortfall revenue."""
    return MartSet.of(spark, data_dir).fill_rate


def mart_revenue_at_risk(spark, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Monthly order value at risk in total and by late, short and overdue type."""
    return MartSet.of(spark, data_dir, as_of).revenue_at_risk
