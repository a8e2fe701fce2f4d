"""Portfolio KPIs, trends, rankings and drill-downs over the marts.

Every report reads mart rows only, so it runs unchanged on marts computed on
the fly (``MartSet``) or on a stored build (``StoredMarts``). Headline KPIs are one
aggregate over the counts and amounts of all marts (``kpi_rows``). Rankings use
``orderBy(...).limit(k)`` (a distributed top-k) and number the few kept rows
afterwards; a window over a whole result is only used on results with one
row per supplier region or supplier name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.functions.rates import (pct, pct_or_zero, ratio, round_half_up,
                                         weighted_mean)
from supplyscope.operators.joins import join_dimension
from supplyscope.operators.numbering import number_rows
from supplyscope.plans.facts import DEFAULT_AS_OF
from supplyscope.plans.marts import MartSet

DEC = "decimal(38,2)"


def _sum_dec(c: str) -> F.Column:
    return F.coalesce(F.sum(c).cast(DEC), F.lit(0).cast(DEC))


def _sum_long(c: str) -> F.Column:
    return F.coalesce(F.sum(c).cast("bigint"), F.lit(0).cast("bigint"))


def _sum_of(c: str) -> F.Column:
    """Sum of a mart column: money stays decimal, counts become bigint; 0 on no rows."""
    money = c.endswith(("_revenue", "_value")) or c == "revenue_at_risk"
    return (_sum_dec(c) if money else _sum_long(c)).alias(c)


def slice_marts(marts, supplier_ids=(), supplier_regions=(), customer_segments=(),
                plant_ids=()) -> "SlicedMarts":
    return SlicedMarts(marts, list(supplier_ids), list(supplier_regions),
                       list(customer_segments), list(plant_ids))


class SlicedMarts:
    """Marts restricted to chosen suppliers, regions, segments and plants.

    An empty choice filters nothing; a null value matches no choice. The
    filter is a plain ``isin`` conjunction on mart columns, so it is pushed
    into the mart scan of a stored build.
    """

    def __init__(self, marts, supplier_ids, supplier_regions, customer_segments, plant_ids):
        self.marts = marts
        self.choices = [("supplier_id", supplier_ids), ("supplier_region", supplier_regions),
                        ("customer_segment", customer_segments), ("plant_id", plant_ids)]

    def _cut(self, df: DataFrame) -> DataFrame:
        cond = F.lit(True)
        for column, values in self.choices:
            if values:
                cond = cond & F.coalesce(F.col(column).isin(values), F.lit(False))
        return df.filter(cond)

    def __getattr__(self, name):
        return self._cut(getattr(self.marts, name))


# ---------------------------------------------------------------- headline

def _otif_total(df: DataFrame, label: str, digits: int, zero: bool) -> DataFrame:
    passed, total = _sum_long("otif_count"), _sum_long("total_shipments")
    rate = pct_or_zero("p", "t", digits) if zero else pct("p", "t", digits)
    return (df.agg(passed.alias("p"), total.alias("t"))
              .select(F.lit(label).alias("definition"), F.col("p").alias("passed"),
                      F.col("t").alias("total"), rate.alias("otif_rate")))


def _mean_lead_time() -> F.Column:
    return round_half_up(ratio(F.sum("lead_days"), F.sum("delivered"), 1.0), 1)


def headline_of(marts) -> DataFrame:
    """The one-row executive KPI set; empty inputs and zero denominators give 0."""
    def rate(part: str, whole: str, name: str) -> F.Column:
        return pct_or_zero(F.sum(part), F.sum(whole), 1).alias(name)

    sums = marts.kpi_rows.agg(
        rate("erp_passed", "delivered", "erp_otif"), rate("logistics_passed", "delivered", "logistics_otif"),
        rate("supplier_passed", "sent", "supplier_otif"), rate("conflicted", "governed", "conflict_rate"),
        rate("qty_shipped", "qty_ordered", "fill_rate"),
        F.coalesce(_mean_lead_time(), F.lit(0.0)).alias("avg_lead_time"),
        _sum_dec("revenue_at_risk").alias("revenue_at_risk"),
        _sum_dec("total_order_value").alias("total_order_value"),
        F.countDistinct(F.when(F.col("orders") > 0, F.col("supplier_id"))).alias("active_suppliers"))
    return sums.select(
        *sums.columns[:-1], F.coalesce(ratio("revenue_at_risk", "total_order_value"), F.lit(0.0)).alias("risk_pct"),
        "active_suppliers")


def kpi_headline(spark, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Three OTIF rates, conflict rate, fill rate, weighted lead time, revenue
    at risk and active suppliers, as one row."""
    return headline_of(MartSet.of(spark, data_dir, as_of))


def kpi_sliced(spark, data_dir: str, supplier_ids=(), supplier_regions=("APAC", "NA"),
               customer_segments=("Enterprise",), plant_ids=(),
               as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The executive KPI set over the chosen slice of suppliers, supplier
    regions, customer segments and plants."""
    marts = slice_marts(MartSet.of(spark, data_dir, as_of), supplier_ids, supplier_regions,
                        customer_segments, plant_ids)
    return headline_of(marts)


def otif_by_definition_of(marts) -> DataFrame:
    rows = (_otif_total(marts.erp_otif, "ERP", 1, False)
            .unionByName(_otif_total(marts.logistics_otif, "LOGISTICS", 1, False))
            .unionByName(_otif_total(marts.supplier_otif, "SUPPLIER", 1, False)))
    erp = rows.filter(F.col("definition") == "ERP").select(F.col("otif_rate").alias("_erp"))
    return (rows.crossJoin(erp)
                .withColumn("spread_vs_erp", round_half_up(F.col("otif_rate") - F.col("_erp"), 1))
                .drop("_erp"))


def kpi_otif_by_definition(spark, data_dir: str) -> DataFrame:
    """OTIF under the ERP, logistics and supplier definitions side by side,
    with each one's spread against the ERP rate in points."""
    return otif_by_definition_of(MartSet.of(spark, data_dir))


def otif_detail_of(marts) -> DataFrame:
    return (_otif_total(marts.erp_otif, "ERP", 2, False)
            .unionByName(_otif_total(marts.logistics_otif, "LOGISTICS", 2, False))
            .unionByName(_otif_total(marts.supplier_otif, "SUPPLIER", 2, False)))


def otif_detail(spark, data_dir: str) -> DataFrame:
    """Passed and total shipments with the OTIF rate to two decimals, per definition."""
    return otif_detail_of(MartSet.of(spark, data_dir))


# ---------------------------------------------------------------- long KPI frame

def kpi_long_of(marts) -> DataFrame:
    """All metrics of all scopes in one grouping-sets aggregate over the KPI rows."""
    def rate(part: str, whole: str) -> F.Column:
        return pct(F.sum(part), F.sum(whole), 1)

    values = {"erp_otif": rate("erp_passed", "delivered"), "logistics_otif": rate("logistics_passed", "delivered"),
              "supplier_otif": rate("supplier_passed", "sent"), "conflict_rate": rate("conflicted", "governed"),
              "fill_rate": rate("qty_shipped", "qty_ordered"), "lead_time": _mean_lead_time(),
              "risk_pct": rate("revenue_at_risk", "total_order_value")}
    scopes = marts.kpi_rows.groupingSets([["supplier_id"], ["supplier_region"], []], "supplier_id", "supplier_region")
    agg = scopes.agg(*[v.alias(name) for name, v in values.items()],
                     F.grouping_id("supplier_id", "supplier_region").alias("_g"))
    scope = F.when(F.col("_g") == 1, "supplier").when(F.col("_g") == 2, "region").otherwise("overall")
    entity = (F.when(F.col("_g") == 1, F.col("supplier_id"))
              .when(F.col("_g") == 2, F.col("supplier_region")).otherwise(F.lit("ALL")))
    return (agg.select(scope.alias("scope"), entity.alias("entity"), *values)
            .unpivot(["scope", "entity"], list(values), "metric", "value")
            .filter(F.col("entity").isNotNull() & F.col("value").isNotNull()))


def kpi_long(spark, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """KPIs per scope and entity (overall, each supplier, each supplier region)
    in long form: the input of status bands, alerts and insights."""
    return kpi_long_of(MartSet.of(spark, data_dir, as_of))


# ---------------------------------------------------------------- risk reports

def top_suppliers_risk_of(marts, k: int = 10) -> DataFrame:
    agg = marts.revenue_at_risk.groupBy("supplier_name").agg(
        _sum_dec("revenue_at_risk").alias("revenue_at_risk"),
        _sum_dec("total_order_value").alias("total_order_value"))
    top = agg.orderBy(F.col("revenue_at_risk").desc(), F.col("supplier_name").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("revenue_at_risk").desc(), F.col("supplier_name").asc_nulls_last())
    return top.select(F.row_number().over(w).alias("rank"), "supplier_name",
                      "revenue_at_risk", "total_order_value")


def top_suppliers_risk(spark, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The ten supplier names with the most revenue at risk, worst first."""
    return top_suppliers_risk_of(MartSet.of(spark, data_dir, as_of))


RISK_TYPES = [("LATE_DELIVERY", "late_delivery"), ("SHORT_SHIPPED", "short_shipped"),
              ("OVERDUE_OPEN", "overdue_open")]


def risk_by_type_of(marts) -> DataFrame:
    sums = marts.revenue_at_risk.agg(
        *[_sum_long(f"{c}_orders").alias(f"{c}_orders") for _, c in RISK_TYPES],
        *[_sum_dec(f"{c}_revenue").alias(f"{c}_revenue") for _, c in RISK_TYPES])
    rows = [F.struct(F.lit(label).alias("risk_type"), F.col(f"{c}_orders").alias("orders"),
                     F.col(f"{c}_revenue").alias("revenue")) for label, c in RISK_TYPES]
    return sums.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def risk_by_type(spark, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Revenue at risk and order counts by risk type (types overlap)."""
    return risk_by_type_of(MartSet.of(spark, data_dir, as_of))


def risk_trend_long_of(marts) -> DataFrame:
    labels = [("Late Delivery", "late_delivery"), ("Short Shipped", "short_shipped"),
              ("Overdue Open", "overdue_open")]
    sums = marts.revenue_at_risk.groupBy("order_month").agg(
        *[_sum_long(f"{c}_orders").alias(f"{c}_orders") for _, c in labels],
        *[_sum_dec(f"{c}_revenue").alias(f"{c}_revenue") for _, c in labels])
    rows = [F.struct(F.lit(label).alias("risk_type"), F.col(f"{c}_orders").alias("orders"),
                     F.col(f"{c}_revenue").alias("revenue")) for label, c in labels]
    return (sums.select("order_month", F.explode(F.array(*rows)).alias("r"))
                .select("order_month", "r.*"))


def risk_trend_long(spark, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Monthly revenue at risk by risk type, in long form."""
    return risk_trend_long_of(MartSet.of(spark, data_dir, as_of))


def worst_region_of(marts) -> DataFrame:
    agg = marts.revenue_at_risk.groupBy("supplier_region").agg(
        _sum_dec("revenue_at_risk").alias("revenue_at_risk"),
        F.sum("total_order_value").alias("_tov"))
    top = agg.orderBy(F.col("revenue_at_risk").desc(),
                      F.col("supplier_region").asc_nulls_last()).limit(1)
    return top.select("supplier_region", "revenue_at_risk",
                      pct("revenue_at_risk", "_tov", 1).alias("risk_pct"))


def worst_region(spark, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The supplier region with the highest revenue at risk and its risk percentage."""
    return worst_region_of(MartSet.of(spark, data_dir, as_of))


def risk_concentration_of(marts, k: int = 5) -> DataFrame:
    rows = marts.revenue_at_risk.filter(F.col("supplier_id").isNotNull())
    agg = rows.groupBy("supplier_id", "supplier_name", "supplier_region").agg(
        _sum_dec("revenue_at_risk").alias("revenue_at_risk"),
        F.sum("total_order_value").alias("_tov"))
    total = rows.agg(F.sum("revenue_at_risk").alias("_all"))
    order = [F.col("revenue_at_risk").desc(), F.col("supplier_id").asc()]
    top = agg.orderBy(*order).limit(k).crossJoin(total)
    share = ratio("revenue_at_risk", "_all")
    w = Window.orderBy(*order)
    cum = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return top.select(
        F.row_number().over(w).alias("rank"), "supplier_id", "supplier_name", "supplier_region",
        "revenue_at_risk", pct("revenue_at_risk", "_tov", 1).alias("risk_pct"),
        round_half_up(share, 1).alias("share_pct"),
        round_half_up(F.sum(share).over(cum), 1).alias("cumulative_share_pct"))


def risk_concentration(spark, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Top five suppliers by revenue at risk with their share and cumulative share."""
    return risk_concentration_of(MartSet.of(spark, data_dir, as_of))


RISK_SUMS = ["total_orders", "total_order_value", "at_risk_orders", "revenue_at_risk",
             "late_delivery_orders", "late_delivery_revenue", "short_shipped_orders",
             "short_shipped_revenue", "overdue_open_orders", "overdue_open_revenue"]


def _risk_sums() -> list[F.Column]:
    return [_sum_of(c) for c in RISK_SUMS]


def supplier_risk_profile_of(marts) -> DataFrame:
    agg = marts.revenue_at_risk.groupBy("supplier_id", "supplier_name",
                                        "supplier_region").agg(*_risk_sums())
    return agg.select(
        "supplier_id", "supplier_name", "supplier_region", *RISK_SUMS,
        pct_or_zero("revenue_at_risk", "total_order_value", 1).alias("risk_pct"),
        (F.col("total_order_value") - F.col("revenue_at_risk")).cast(DEC).alias("safe_revenue"))


def supplier_risk_profile(spark, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per supplier: orders and value at risk by type, risk percentage, safe revenue."""
    return supplier_risk_profile_of(MartSet.of(spark, data_dir, as_of))


def portfolio_totals_of(marts) -> DataFrame:
    cols = ["total_orders", "total_order_value", "at_risk_orders", "revenue_at_risk",
            "late_delivery_revenue", "short_shipped_revenue", "overdue_open_revenue"]
    agg = marts.revenue_at_risk.agg(
        F.countDistinct("supplier_id").alias("suppliers"),
        *[_sum_of(c) for c in cols])
    return agg.select(
        "suppliers", *cols,
        pct_or_zero("revenue_at_risk", "total_order_value", 1).alias("risk_pct"),
        (F.col("total_order_value") - F.col("revenue_at_risk")).cast(DEC).alias("safe_revenue"))


def portfolio_totals(spark, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Grand totals of the supplier risk profile."""
    return portfolio_totals_of(MartSet.of(spark, data_dir, as_of))


def region_risk_profile_of(marts) -> DataFrame:
    cols = ["total_orders", "total_order_value", "revenue_at_risk", "late_delivery_revenue",
            "short_shipped_revenue", "overdue_open_revenue"]
    agg = marts.revenue_at_risk.groupBy("supplier_region").agg(
        *[_sum_of(c) for c in cols])
    w = Window.orderBy(F.col("revenue_at_risk").desc(), F.col("supplier_region").asc_nulls_last())
    return agg.select(F.row_number().over(w).alias("rank"), "supplier_region", *cols,
                      pct("revenue_at_risk", "total_order_value", 1).alias("risk_pct"))


def region_risk_profile(spark, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per supplier region: risk totals by type and risk percentage, ranked."""
    return region_risk_profile_of(MartSet.of(spark, data_dir, as_of))


SEGMENTS = [("enterprise", "Enterprise"), ("smb", "SMB"), ("government", "Government")]


def risk_heatmap_of(marts) -> DataFrame:
    seg = F.col("customer_segment")
    aggs = []
    for name, value in SEGMENTS:
        aggs.append(F.sum(F.when(seg == value, F.col("revenue_at_risk"))).alias(f"_r_{name}"))
        aggs.append(F.sum(F.when(seg == value, F.col("total_order_value"))).alias(f"_v_{name}"))
    agg = marts.revenue_at_risk.groupBy("supplier_region").agg(*aggs)
    return agg.select("supplier_region",
                      *[pct(f"_r_{n}", f"_v_{n}", 1).alias(n) for n, _ in SEGMENTS])


def risk_heatmap(spark, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Risk percentage of each supplier region (rows) by customer segment (columns)."""
    return risk_heatmap_of(MartSet.of(spark, data_dir, as_of))


def value_vs_risk_of(marts) -> DataFrame:
    df = marts.revenue_at_risk
    agg = df.groupBy("supplier_id", "supplier_name", "supplier_region").agg(
        _sum_dec("total_order_value").alias("total_order_value"),
        pct(F.sum("at_risk_orders"), F.sum("total_orders"), 1).alias("at_risk_rate"))
    portfolio = df.agg(pct(F.sum("at_risk_orders"), F.sum("total_orders"), 1)
                       .alias("portfolio_at_risk_rate"))
    return agg.crossJoin(portfolio).withColumn(
        "above_average",
        F.coalesce(F.col("at_risk_rate") > F.col("portfolio_at_risk_rate"), F.lit(False)))


def value_vs_risk(spark, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per supplier: total order value against its at-risk order rate and the portfolio rate."""
    return value_vs_risk_of(MartSet.of(spark, data_dir, as_of))


# ---------------------------------------------------------------- conflict reports

def _w1(x: str) -> F.Column:
    return round_half_up(weighted_mean(x, "total_shipments"), 1)


def conflict_headline_of(marts) -> DataFrame:
    agg = marts.canonical_otif.agg(
        _sum_long("conflicted_shipments").alias("conflicted"),
        _sum_long("total_shipments").alias("total"),
        _w1("otif_rate_canonical").alias("erp_otif"),
        _w1("on_time_rate_logistics").alias("logistics_on_time"),
        _w1("on_time_rate_supplier").alias("supplier_on_time"))
    return agg.select(
        pct("conflicted", "total", 1).alias("conflict_rate"), "conflicted", "total",
        "erp_otif", "logistics_on_time", "supplier_on_time",
        round_half_up(F.col("supplier_on_time") - F.col("erp_otif"), 1).alias("headline_spread"))


def conflict_headline(spark, data_dir: str) -> DataFrame:
    """Overall conflict figures with weighted canonical OTIF and on-time rates."""
    return conflict_headline_of(MartSet.of(spark, data_dir))


def definition_trend_long_of(marts) -> DataFrame:
    agg = marts.canonical_otif.groupBy("order_month").agg(
        _w1("on_time_rate_erp").alias("ERP"),
        _w1("on_time_rate_logistics").alias("Logistics"),
        _w1("on_time_rate_supplier").alias("Supplier"),
        pct(F.sum("conflicted_shipments"), F.sum("total_shipments"), 1).alias("conflict_rate"))
    rows = [F.struct(F.lit(d).alias("definition"), F.col(d).alias("on_time_rate"))
            for d in ("ERP", "Logistics", "Supplier")]
    return (agg.select("order_month", "conflict_rate", F.explode(F.array(*rows)).alias("r"))
               .select("order_month", "r.definition", "r.on_time_rate", "conflict_rate"))


def definition_trend_long(spark, data_dir: str) -> DataFrame:
    """Monthly on-time rate per definition in long form, with the monthly conflict rate."""
    return definition_trend_long_of(MartSet.of(spark, data_dir))


def _conflict_by(marts, keys: list[str]) -> DataFrame:
    agg = marts.canonical_otif.groupBy(*keys).agg(
        _sum_long("total_shipments").alias("shipments"),
        _sum_long("conflicted_shipments").alias("conflicted"),
        _w1("on_time_rate_erp").alias("erp_on_time"),
        _w1("on_time_rate_supplier").alias("supplier_on_time"))
    return agg.select(
        *keys, "shipments", "conflicted",
        pct("conflicted", "shipments", 1).alias("conflict_rate"),
        "erp_on_time", "supplier_on_time",
        round_half_up(F.col("supplier_on_time") - F.col("erp_on_time"), 1).alias("spread"))


def conflict_by_supplier_of(marts) -> DataFrame:
    return _conflict_by(marts, ["supplier_id", "supplier_name", "supplier_region",
                                "reliability_score"])


def conflict_by_supplier(spark, data_dir: str) -> DataFrame:
    """Per supplier: conflict rate, ERP and supplier on-time rates and their spread."""
    return conflict_by_supplier_of(MartSet.of(spark, data_dir))


def conflict_by_region_of(marts) -> DataFrame:
    return _conflict_by(marts, ["supplier_region"])


def conflict_by_region(spark, data_dir: str) -> DataFrame:
    """Per supplier region: conflict rate, ERP and supplier on-time rates and their spread."""
    return conflict_by_region_of(MartSet.of(spark, data_dir))


def reliability_vs_spread_of(marts) -> DataFrame:
    rows = conflict_by_supplier_of(marts).filter(
        F.col("reliability_score").isNotNull() & F.col("spread").isNotNull())
    g = rows.groupingSets([["supplier_region"], []], "supplier_region")
    corr = F.corr("reliability_score", "spread")
    agg = g.agg(F.grouping_id("supplier_region").alias("_g"),
                F.count(F.lit(1)).alias("suppliers"),
                _sum_long("shipments").alias("shipments"),
                F.when((F.count(F.lit(1)) >= 2) & (F.stddev_pop("reliability_score") > 0)
                       & (F.stddev_pop("spread") > 0), corr).alias("correlation"),
                weighted_mean("spread", "shipments").alias("weighted_spread"))
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("supplier_region"))
        .alias("supplier_region"),
        "suppliers", "shipments",
        F.when(~F.isnan("correlation"), F.col("correlation")).alias("correlation"),
        "weighted_spread")


def reliability_vs_spread(spark, data_dir: str) -> DataFrame:
    """Correlation of supplier reliability with definition spread, per region and overall."""
    return reliability_vs_spread_of(MartSet.of(spark, data_dir))


def spread_quartiles_of(marts) -> DataFrame:
    rows = conflict_by_supplier_of(marts).filter(F.col("spread").isNotNull())
    q = F.percentile(F.col("spread"), F.array(*[F.lit(p) for p in (0.0, 0.25, 0.5, 0.75, 1.0)]))
    agg = rows.groupBy("supplier_region").agg(F.count(F.lit(1)).alias("suppliers"), q.alias("q"))
    names = ["min_spread", "q1_spread", "median_spread", "q3_spread", "max_spread"]
    return agg.select("supplier_region", "suppliers",
                      *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def spread_quartiles(spark, data_dir: str) -> DataFrame:
    """Five-number summary of per-supplier definition spread within each region."""
    return spread_quartiles_of(MartSet.of(spark, data_dir))


# ---------------------------------------------------------------- trends and detail

def trend_lead_time_of(marts) -> DataFrame:
    return marts.lead_time.groupBy("order_month").agg(
        _w1("avg_lead_time_days").alias("avg_lead_time"),
        _sum_long("total_shipments").alias("total_shipments"))


def trend_lead_time(spark, data_dir: str) -> DataFrame:
    """Monthly weighted average lead time."""
    return trend_lead_time_of(MartSet.of(spark, data_dir))


def trend_conflict_of(marts) -> DataFrame:
    agg = marts.canonical_otif.groupBy("order_month").agg(
        _sum_long("conflicted_shipments").alias("conflicted_shipments"),
        _sum_long("total_shipments").alias("total_shipments"))
    return agg.withColumn("conflict_rate",
                          pct("conflicted_shipments", "total_shipments", 1))


def trend_conflict(spark, data_dir: str) -> DataFrame:
    """Monthly share of delivered shipments whose on-time verdicts disagree."""
    return trend_conflict_of(MartSet.of(spark, data_dir))


def lead_time_by_region_of(marts) -> DataFrame:
    agg = marts.lead_time.groupBy("supplier_region").agg(
        _sum_long("total_shipments").alias("shipments"),
        _w1("avg_lead_time_days").alias("avg_lead_time"))
    has = F.col("avg_lead_time").isNotNull()
    region = F.col("supplier_region").asc_nulls_last()
    slow = Window.partitionBy(has).orderBy(F.col("avg_lead_time").desc(), region)
    fast = Window.partitionBy(has).orderBy(F.col("avg_lead_time").asc(), region)
    return agg.select("supplier_region", "shipments", "avg_lead_time",
                      (has & (F.row_number().over(slow) == 1)).alias("is_slowest"),
                      (has & (F.row_number().over(fast) == 1)).alias("is_fastest"))


def lead_time_by_region(spark, data_dir: str) -> DataFrame:
    """Weighted lead time per supplier region, marking the slowest and fastest."""
    return lead_time_by_region_of(MartSet.of(spark, data_dir))


def lead_time_range_of(marts) -> DataFrame:
    return marts.lead_time.agg(_w1("avg_lead_time_days").alias("avg_lead_time"),
                               F.min("min_lead_time_days").alias("min_lead_time"),
                               F.max("max_lead_time_days").alias("max_lead_time"))


def lead_time_range(spark, data_dir: str) -> DataFrame:
    """Portfolio lead time: weighted average, shortest and longest days."""
    return lead_time_range_of(MartSet.of(spark, data_dir))


def fill_detail_of(marts) -> DataFrame:
    agg = marts.fill_rate.agg(
        _sum_long("total_qty_ordered").alias("total_qty_ordered"),
        _sum_long("total_qty_shipped").alias("total_qty_shipped"),
        F.sum("fully_filled_orders").alias("_ff"), F.sum("total_orders").alias("_n"))
    return agg.select("total_qty_ordered", "total_qty_shipped",
                      pct("total_qty_shipped", "total_qty_ordered", 2).alias("fill_rate"),
                      pct("_ff", "_n", 2).alias("perfect_order_rate"))


def fill_detail(spark, data_dir: str) -> DataFrame:
    """Portfolio ordered and shipped units, fill rate and perfect-order rate."""
    return fill_detail_of(MartSet.of(spark, data_dir))


def supplier_otif_of(marts) -> DataFrame:
    """Shipments and ERP OTIF per supplier name and region, without a ranking."""
    return marts.erp_otif.groupBy("supplier_name", "supplier_region").agg(
        _sum_long("total_shipments").alias("shipments"),
        pct(F.sum("otif_count"), F.sum("total_shipments"), 1).alias("otif"))


def supplier_otif_league_of(marts) -> DataFrame:
    """Suppliers numbered by OTIF over all tasks: there may be too many for one."""
    placed = number_rows(supplier_otif_of(marts), F.col("otif").asc_nulls_last(),
                         F.col("supplier_name").asc_nulls_last(), F.col("supplier_region").asc_nulls_last())
    return placed.select((F.col("number") + 1).cast("int").alias("rank"), "supplier_name", "supplier_region",
                         "shipments", "otif")


def supplier_otif_league(spark, data_dir: str) -> DataFrame:
    """Suppliers ranked by ERP OTIF, worst first."""
    return supplier_otif_league_of(MartSet.of(spark, data_dir))


# ---------------------------------------------------------------- large-group estimates

def approx_lead_time_percentiles_of(inputs, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and p95 lead days per supplier.

    ``percentile_approx`` keeps a bounded quantile sketch per group (its size
    depends on ``accuracy``, not on the group), so a supplier holding a third
    of all shipments costs no more memory than a small one; the returned
    values are actual lead days whose rank is within ``1/accuracy`` of the
    target rank.
    """
    from supplyscope.plans.facts import ORDER_COLUMNS, score_shipments
    scored = score_shipments(inputs.orders.select(*ORDER_COLUMNS), inputs.shipments)
    delivered = scored.filter((F.col("order_status") == "DELIVERED")
                              & F.col("delivery_date").isNotNull())
    q = F.percentile_approx("lead_time_days", [0.5, 0.95], accuracy)
    agg = delivered.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("shipments"), q.alias("q"))
    return agg.select("supplier_id", "shipments", F.col("q")[0].cast("int").alias("approx_median"),
                      F.col("q")[1].cast("int").alias("approx_p95"))


def approx_lead_time_percentiles(spark, data_dir: str) -> DataFrame:
    """Approximate median and 95th-percentile lead days per supplier."""
    from supplyscope.sources.inputs import Inputs
    return approx_lead_time_percentiles_of(Inputs(spark, data_dir))


def late_arrivals_of(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Rows stamped on or after the first day of the second month after their own.

    Stored rows, repeats included; a null stamp is never late.
    """
    def per(df, name, date_col):
        month = F.trunc(F.col(date_col), "MM")
        cutoff = F.add_months(month, 2).cast("timestamp_ntz")
        late = (F.coalesce(F.col("created_at") >= cutoff, F.lit(False))
                | F.coalesce(F.col("updated_at") >= cutoff, F.lit(False)))
        return (df.select(month.alias("month"), late.alias("_late"))
                  .groupBy("month").agg(F.count(F.lit(1)).alias("rows"),
                                        F.count_if("_late").cast("bigint").alias("late_rows"))
                  .select(F.lit(name).alias("table_name"), "month", "rows", "late_rows",
                          pct("late_rows", "rows", 2).alias("late_pct")))

    return (per(orders, "purchase_orders", "order_date")
            .unionByName(per(shipments, "shipments", "ship_date")))


def late_arrivals(spark, data_dir: str) -> DataFrame:
    """Order and shipment rows that arrived or changed after their month closed."""
    from supplyscope.sources.inputs import Inputs
    inp = Inputs(spark, data_dir)
    return late_arrivals_of(inp.raw("purchase_orders"), inp.raw("shipments"))


# ---------------------------------------------------------------- scorecard

SCORECARD_METRICS = ["erp_otif", "logistics_otif", "supplier_otif", "conflict_rate",
                     "fill_rate", "lead_time", "risk_pct"]


def supplier_scorecard_of(marts) -> DataFrame:
    """One row per supplier with every headline KPI side by side.

    The supplier rows of the long KPI table are pivoted on a fixed metric list
    (no pass over the data to discover pivot values); revenue at risk and
    order value come from the risk mart, names from the current suppliers.
    """
    long = kpi_long_of(marts).filter(F.col("scope") == "supplier")
    wide = (long.groupBy(F.col("entity").alias("supplier_id"))
                .pivot("metric", SCORECARD_METRICS).agg(F.first("value")))
    risk = (marts.revenue_at_risk.filter(F.col("supplier_id").isNotNull())
            .groupBy("supplier_id").agg(_sum_dec("revenue_at_risk").alias("revenue_at_risk"),
                                        _sum_dec("total_order_value").alias("total_order_value")))
    names = marts.inputs.suppliers.select("supplier_id", "supplier_name",
                                          F.col("region").alias("supplier_region"))
    out = wide.join(risk, "supplier_id", "full")
    out = join_dimension(out, names, "supplier_id", marts.inputs.stored_rows("suppliers"))
    return out.select("supplier_id", "supplier_name", "supplier_region",
                      *[F.col(m).alias("avg_lead_time" if m == "lead_time" else m)
                        for m in SCORECARD_METRICS],
                      F.coalesce("revenue_at_risk", F.lit(0).cast(DEC)).alias("revenue_at_risk"),
                      F.coalesce("total_order_value", F.lit(0).cast(DEC)).alias("total_order_value"))


def supplier_scorecard(spark, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per supplier: OTIF under the three definitions, conflict rate, fill rate,
    weighted lead time, risk percentage and revenue at risk in one row."""
    return supplier_scorecard_of(MartSet.of(spark, data_dir, as_of))


def supplier_otif_trend_of(marts) -> DataFrame:
    """Monthly ERP OTIF per supplier with the change against the supplier's
    previous month present.

    The window is partitioned by supplier over already aggregated monthly
    rows, so a partition holds one row per month however many shipments a
    supplier has.
    """
    monthly = marts.erp_otif.groupBy("supplier_id", "order_month").agg(
        _sum_long("total_shipments").alias("shipments"),
        pct(F.sum("otif_count"), F.sum("total_shipments"), 1).alias("otif"))
    w = Window.partitionBy("supplier_id").orderBy("order_month")
    prev = F.lag("otif").over(w)
    return monthly.select("supplier_id", "order_month", "shipments", "otif",
                          prev.alias("previous_otif"),
                          round_half_up(F.col("otif") - prev, 1).alias("change_pts"))


def supplier_otif_trend(spark, data_dir: str) -> DataFrame:
    """Month-over-month ERP OTIF per supplier, to show direction next to level."""
    return supplier_otif_trend_of(MartSet.of(spark, data_dir))
