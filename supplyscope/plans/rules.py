"""Rules as rows: KPI status bands, alerts, insights, question routing and
what-if scenarios.

Every rule set is a small table (bands, thresholds, patterns, scenarios) that
is joined to the KPI frames; nothing is decided by driver-side ``if`` chains
over collected values. Rule tables are a handful of rows by construction, so
they are broadcast.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.functions.rates import pct, pct_or_zero, ratio, round_half_up
from supplyscope.plans import kpi
from supplyscope.plans.facts import DEFAULT_AS_OF
from supplyscope.plans.marts import MartSet
from supplyscope.sources.inputs import Inputs

# ---------------------------------------------------------------- status bands

# Traffic-light bands per KPI: (metric, comparison, bound, status, priority).
# The first band (lowest priority number) whose comparison holds decides.
STATUS_BANDS = [
    ("erp_otif", "lt", 30.0, "critical", 1), ("erp_otif", "lt", 70.0, "warning", 2),
    ("erp_otif", "any", None, "healthy", 3),
    ("logistics_otif", "lt", 30.0, "critical", 1), ("logistics_otif", "lt", 70.0, "warning", 2),
    ("logistics_otif", "any", None, "healthy", 3),
    ("supplier_otif", "lt", 30.0, "critical", 1), ("supplier_otif", "lt", 70.0, "warning", 2),
    ("supplier_otif", "any", None, "healthy", 3),
    ("conflict_rate", "gt", 50.0, "critical", 1), ("conflict_rate", "gt", 25.0, "warning", 2),
    ("conflict_rate", "any", None, "healthy", 3),
    ("risk_pct", "gt", 70.0, "critical", 1), ("risk_pct", "gt", 40.0, "warning", 2),
    ("risk_pct", "any", None, "healthy", 3),
    ("fill_rate", "gt", 95.0, "healthy", 1), ("fill_rate", "any", None, "warning", 2),
    ("lead_time", "lt", 15.0, "healthy", 1), ("lead_time", "any", None, "warning", 2),
]


def _bands(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        STATUS_BANDS, "metric string, op string, bound double, status string, priority int")


def apply_bands(kpis: DataFrame, keys: list[str]) -> DataFrame:
    """Status of each (keys..., metric, value) row from the band table."""
    bands = F.broadcast(_bands(kpis.sparkSession))
    j = kpis.join(bands, "metric")
    holds = (F.when(F.col("op") == "lt", F.col("value") < F.col("bound"))
              .when(F.col("op") == "gt", F.col("value") > F.col("bound"))
              .otherwise(F.lit(True)))
    hit = j.filter(holds)
    return hit.groupBy(*keys, "metric", "value").agg(
        F.min_by("status", "priority").alias("status"))


def kpi_status_of(marts) -> DataFrame:
    overall = kpi.kpi_long_of(marts).filter(F.col("scope") == "overall").select("metric", "value")
    return apply_bands(overall, []).select("metric", "value", "status")


def kpi_status(spark, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Traffic-light status of each portfolio KPI."""
    return kpi_status_of(MartSet.of(spark, data_dir, as_of))


def entity_status_of(marts) -> DataFrame:
    rows = kpi.kpi_long_of(marts).filter(F.col("scope").isin("supplier", "region"))
    return apply_bands(rows, ["scope", "entity"]).select("scope", "entity", "metric", "value",
                                                          "status")


def entity_status(spark, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Traffic-light status of each KPI for every supplier and supplier region."""
    return entity_status_of(MartSet.of(spark, data_dir, as_of))


# ---------------------------------------------------------------- alerts

DEFAULT_THRESHOLDS = {"conflict": 50.0, "risk": 70.0, "otif": 40.0, "lead": 15.0, "fill": 95.0}


def threshold_alerts_of(marts, thresholds: dict | None = None) -> DataFrame:
    t = {**DEFAULT_THRESHOLDS, **(thresholds or {})}
    h = kpi.headline_of(marts)
    c, r = F.col("conflict_rate"), F.col("risk_pct")
    rows = [
        ("conflict", F.when(c > t["conflict"], "danger").when(c > 0.8 * t["conflict"], "warning"),
         c, t["conflict"]),
        ("revenue_risk", F.when(r > t["risk"], "danger").when(r > 0.8 * t["risk"], "warning"),
         r, t["risk"]),
        ("erp_otif", F.when(F.col("erp_otif") < t["otif"], "danger"), F.col("erp_otif"),
         t["otif"]),
        ("lead_time", F.when(F.col("avg_lead_time") > t["lead"], "warning"),
         F.col("avg_lead_time"), t["lead"]),
        ("fill_rate", F.when(F.col("fill_rate") < t["fill"], "warning").otherwise("info"),
         F.col("fill_rate"), t["fill"]),
    ]
    structs = [F.struct(F.lit(a).alias("alert"), sev.alias("severity"),
                        v.cast("double").alias("value"), F.lit(th).cast("double").alias("threshold"))
               for a, sev, v, th in rows]
    return (h.select(F.explode(F.array(*structs)).alias("a")).select("a.*")
             .filter(F.col("severity").isNotNull()))


def threshold_alerts(spark, data_dir: str, conflict: float = 50.0, risk: float = 70.0,
                     otif: float = 40.0, lead: float = 15.0, fill: float = 95.0) -> DataFrame:
    """Portfolio alerts against thresholds, warning at 80 % of a threshold."""
    return threshold_alerts_of(MartSet.of(spark, data_dir), dict(
        conflict=conflict, risk=risk, otif=otif, lead=lead, fill=fill))


def entity_alerts_of(marts, otif: float = 40.0, lead: float = 15.0) -> DataFrame:
    # The worst supplier comes from an aggregate, in the league's order, names that are null last.
    worst = F.struct("otif", F.col("supplier_name").isNull(), "supplier_name")
    low = (kpi.supplier_otif_of(marts).filter(F.col("otif") < otif)
           .agg(F.min_by(F.struct("supplier_name", "otif"), worst).alias("w"),
                F.count(F.lit(1)).alias("affected")).filter(F.col("affected") > 0))
    sup = low.select(F.lit("supplier_otif").alias("alert"), F.lit("warning").alias("severity"),
                     F.col("w.supplier_name").alias("entity"), F.col("w.otif").alias("value"),
                     F.col("affected").cast("bigint").alias("affected"))
    regions = kpi.lead_time_by_region_of(marts).filter(F.col("avg_lead_time") > lead)
    reg = regions.select(F.lit("regional_lead_time").alias("alert"),
                         F.lit("info").alias("severity"), F.col("supplier_region").alias("entity"),
                         F.col("avg_lead_time").alias("value"),
                         F.lit(1).cast("bigint").alias("affected"))
    return sup.unionByName(reg)


def entity_alerts(spark, data_dir: str, otif: float = 40.0, lead: float = 15.0) -> DataFrame:
    """Suppliers below the OTIF threshold (naming the worst) and slow supplier regions."""
    return entity_alerts_of(MartSet.of(spark, data_dir), otif, lead)


def alert_counts_of(marts) -> DataFrame:
    sev = (threshold_alerts_of(marts).select("severity")
           .unionByName(entity_alerts_of(marts).select("severity")))
    counts = sev.groupBy("severity").agg(F.count(F.lit(1)).alias("alerts"))
    levels = sev.sparkSession.createDataFrame(
        [("danger",), ("warning",), ("info",)], "severity string")
    return (levels.join(counts, "severity", "left")
                  .select("severity", F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts")))


def alert_counts(spark, data_dir: str) -> DataFrame:
    """Number of portfolio and entity alerts per severity."""
    return alert_counts_of(MartSet.of(spark, data_dir))


def dashboard_alerts_of(marts) -> DataFrame:
    h = kpi.headline_of(marts)
    top = kpi.top_suppliers_risk_of(marts).filter(F.col("rank") == 1)
    c, r, e = F.col("conflict_rate"), F.col("risk_pct"), F.col("erp_otif")
    none = F.lit(None).cast("string")
    fixed = h.select(F.explode(F.array(
        F.struct(F.lit("conflict").alias("alert"), F.when(c > 50, "danger").alias("severity"),
                 none.alias("entity"), c.alias("value")),
        F.struct(F.lit("revenue_risk").alias("alert"), F.when(r > 70, "danger").alias("severity"),
                 none.alias("entity"), r.alias("value")),
        F.struct(F.lit("erp_otif").alias("alert"), F.when(e < 30, "warning").alias("severity"),
                 none.alias("entity"), e.alias("value")),
    )).alias("a")).select("a.*").filter(F.col("severity").isNotNull())
    worst = top.select(F.lit("worst_supplier").alias("alert"), F.lit("warning").alias("severity"),
                       F.col("supplier_name").alias("entity"),
                       F.col("revenue_at_risk").cast("double").alias("value"))
    return fixed.unionByName(worst)


def dashboard_alerts(spark, data_dir: str) -> DataFrame:
    """The dashboard's alert strip: conflict, revenue risk, worst supplier, low ERP OTIF."""
    return dashboard_alerts_of(MartSet.of(spark, data_dir))


def _driver(late: str, short: str, overdue: str) -> tuple[F.Column, F.Column]:
    lt, sh, ov = F.col(late), F.col(short), F.col(overdue)
    which = (F.when((lt >= sh) & (lt >= ov), "late_delivery")
              .when(sh >= ov, "short_shipped").otherwise("overdue_open"))
    value = (F.when(which == "late_delivery", lt).when(which == "short_shipped", sh)
              .otherwise(ov))
    return which, value


def dominant_risk_driver_of(marts) -> DataFrame:
    prof = kpi.supplier_risk_profile_of(marts)
    cols = ["late_delivery_revenue", "short_shipped_revenue", "overdue_open_revenue"]
    per = prof.select(F.col("supplier_id").alias("scope_id"), *cols)
    total = prof.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)").alias(c)
                       for c in cols]).select(F.lit("ALL").alias("scope_id"), *cols)
    which, value = _driver(*cols)
    return per.unionByName(total).select("scope_id", which.alias("driver"),
                                         value.cast("decimal(38,2)").alias("driver_revenue"))


def dominant_risk_driver(spark, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Risk type carrying the most revenue at risk, for the portfolio and each supplier."""
    return dominant_risk_driver_of(MartSet.of(spark, data_dir, as_of))


# ---------------------------------------------------------------- questions

# Intent patterns in routing order; within an intent any pattern may match.
INTENT_PATTERNS = [
    ("revenue_at_risk_top", ["top.+supplier.+revenue", "highest.+revenue.+risk",
                             "supplier.+highest.+risk", "top.+risk", "revenue.+risk.+supplier",
                             "worst.+supplier"]),
    ("revenue_at_risk_total", ["total.+revenue.+risk", "how much.+risk", "revenue.+at.+risk$",
                               "^revenue.+risk"]),
    ("erp_otif", ["erp.+otif", "otif.+erp", "current.+erp"]),
    ("logistics_otif", ["logistics.+otif", "otif.+logistics", "carrier.+otif"]),
    ("supplier_otif", ["supplier.+otif", "otif.+supplier", "procurement.+otif"]),
    ("otif_compare", ["compare.+otif", "otif.+compar", "all.+otif", "three.+otif",
                      "otif.+definition", "different.+otif", "why.+different", "conflict"]),
    ("fill_rate", ["fill.+rate", "fulfillment.+rate", "quantity.+shipped", "shortfall"]),
    ("lead_time", ["lead.+time", "delivery.+time", "how.+long", "days.+deliver"]),
    ("otif_explain", ["what.+is.+otif", "explain.+otif", "define.+otif", "otif.+mean"]),
]


def intent_of(text: F.Column) -> F.Column:
    """First intent whose patterns match (case-insensitive, unanchored), else unknown."""
    out = F.lit("unknown")
    for intent, patterns in reversed(INTENT_PATTERNS):
        rx = "(?i)" + "|".join(f"(?:{p})" for p in patterns)
        out = F.when(F.coalesce(text.rlike(rx), F.lit(False)), F.lit(intent)).otherwise(out)
    return out


def question_intents_of(questions: DataFrame) -> DataFrame:
    one = questions.dropDuplicates(["question_id"])
    return one.select("question_id", intent_of(F.col("question_text")).alias("intent"))


def question_intents(spark, data_dir: str) -> DataFrame:
    """Route each user question to a metric intent; first matching pattern wins."""
    return question_intents_of(Inputs(spark, data_dir).raw("questions"))


def answer_facts_of(marts) -> DataFrame:
    """One fact per intent, all from one aggregate of the KPI rows."""
    parts = ["erp_passed", "logistics_passed", "delivered", "supplier_passed", "sent", "conflicted", "governed",
             "qty_ordered", "qty_shipped", "lead_days", "revenue_at_risk"]
    by_name = marts.kpi_rows.groupBy("supplier_name").agg(*[F.sum(c).alias(c) for c in parts])
    total = by_name.agg(*[F.sum(c).alias(c) for c in parts], F.max("revenue_at_risk").alias("top"))
    facts = [
        ("revenue_at_risk_top", "top_supplier_revenue_at_risk", F.col("top").cast("double")),
        ("revenue_at_risk_total", "revenue_at_risk", F.coalesce(F.col("revenue_at_risk").cast("double"), F.lit(0.0))),
        ("otif_compare", "conflict_rate", pct_or_zero("conflicted", "governed", 1)),
        ("erp_otif", "otif_rate", pct("erp_passed", "delivered", 2)),
        ("logistics_otif", "otif_rate", pct("logistics_passed", "delivered", 2)),
        ("supplier_otif", "otif_rate", pct("supplier_passed", "sent", 2)),
        ("fill_rate", "fill_rate", pct("qty_shipped", "qty_ordered", 2)),
        ("lead_time", "avg_lead_time", round_half_up(ratio("lead_days", "delivered", 1.0), 1)),
    ]
    return total.select(F.inline(F.array(*[
        F.struct(F.lit(intent).alias("intent"), F.lit(fact).alias("fact"), value.alias("value"))
        for intent, fact, value in facts])))


def question_answers_of(marts, questions: DataFrame) -> DataFrame:
    routed = question_intents_of(questions)
    facts = F.broadcast(answer_facts_of(marts))
    return routed.join(facts, "intent", "left").select("question_id", "intent", "fact", "value")


def question_answers(spark, data_dir: str) -> DataFrame:
    """Every routed question with the one metric fact its intent asks for."""
    marts = MartSet.of(spark, data_dir)
    return question_answers_of(marts, marts.inputs.raw("questions"))


# ---------------------------------------------------------------- scenarios

# What-if scenarios: (name, OTIF gain in points, conflict cut in points,
# lead-time cut in percent, fill gain in points).
DEFAULT_SCENARIOS = [("modest", 5.0, 10.0, 10.0, 2.0), ("target", 15.0, 25.0, 20.0, 4.0),
                     ("stretch", 30.0, 50.0, 35.0, 8.0)]

LOWER_IS_BETTER = ["conflict_rate", "lead_time", "revenue_at_risk", "risk_pct"]


def scenario_projection_of(marts, scenarios: DataFrame) -> DataFrame:
    h = kpi.headline_of(marts)
    j = F.broadcast(scenarios).crossJoin(h)
    o = F.col("erp_otif")
    otif2 = F.least(o + F.col("otif_gain"), F.lit(100.0))
    rar = F.col("revenue_at_risk").cast("double")
    rar2 = F.when(o >= 100, F.lit(0.0)).otherwise(rar * (F.lit(100.0) - otif2) / (F.lit(100.0) - o))
    tov = F.col("total_order_value").cast("double")
    risk2 = F.when(tov == 0, F.lit(0.0)).otherwise(F.lit(100.0) * rar2 / tov)
    metrics = [
        ("erp_otif", o, otif2),
        ("conflict_rate", F.col("conflict_rate"),
         F.greatest(F.col("conflict_rate") - F.col("conflict_cut"), F.lit(0.0))),
        ("lead_time", F.col("avg_lead_time"),
         F.col("avg_lead_time") * (F.lit(1.0) - F.col("lead_cut_pct") / 100.0)),
        ("fill_rate", F.col("fill_rate"), F.least(F.col("fill_rate") + F.col("fill_gain"),
                                                  F.lit(100.0))),
        ("revenue_at_risk", rar, rar2),
        ("risk_pct", F.col("risk_pct"), risk2),
    ]
    rows = [F.struct(F.lit(m).alias("metric"), b.cast("double").alias("baseline"),
                     p.cast("double").alias("projected")) for m, b, p in metrics]
    long = j.select("scenario", F.explode(F.array(*rows)).alias("r")).select("scenario", "r.*")
    delta = F.col("projected") - F.col("baseline")
    better = F.when(F.col("metric").isin(LOWER_IS_BETTER), -delta).otherwise(delta)
    label = (F.when(better > 0, "improvement").when(better < 0, "decline")
              .otherwise("unchanged"))
    return long.select("scenario", "metric", "baseline", "projected", delta.alias("delta"),
                       label.alias("label"))


def scenario_table(spark: SparkSession, rows=DEFAULT_SCENARIOS) -> DataFrame:
    return spark.createDataFrame(rows, "scenario string, otif_gain double, conflict_cut double, "
                                       "lead_cut_pct double, fill_gain double")


def scenario_projection(spark, data_dir: str, scenarios=DEFAULT_SCENARIOS) -> DataFrame:
    """Headline KPIs projected under each improvement scenario, with change labels."""
    return scenario_projection_of(MartSet.of(spark, data_dir), scenario_table(spark, scenarios))


# ---------------------------------------------------------------- insights

def insights_of(marts) -> DataFrame:
    """Insight cards from rule rows over the KPI tables.

    Columns: category, insight (a stable id), title, level, value. Levels:
    danger, warning, success.
    """
    h = kpi.headline_of(marts)
    e, lg, s = F.col("erp_otif"), F.col("logistics_otif"), F.col("supplier_otif")

    def said(pattern: str, *values: Column) -> Column:
        return F.format_string(pattern, *values)

    def level(value: Column, danger: float, warning: float) -> Column:
        """Level of a value that is better the lower it is."""
        return F.when(value > danger, "danger").when(value > warning, "warning").otherwise("success")

    conflict, risk, lead, fill = (F.col(c) for c in ("conflict_rate", "risk_pct", "avg_lead_time",
                                                     "fill_rate"))
    head_rows = [
        ("definition_gap", "otif_spread",
         said("The same shipments score %.1f points better by the supplier's promise than by ours", s - e),
         level(s - e, 30, 10), s - e),
        ("definition_gap", "erp_otif",
         said("%.1f of 100 shipments kept the date promised to the customer, in full", e),
         level(100 - e, 70, 30), e),
        ("definition_gap", "logistics_otif",
         said("%.1f of 100 shipments kept the carrier's own date, in full", lg),
         level(100 - lg, 70, 50), lg),
        ("definition_gap", "conflict_rate",
         said("For %.1f of 100 deliveries the three definitions disagree on lateness", conflict),
         level(conflict, 50, 10), conflict),
        ("risk", "revenue_at_risk",
         said("Late, short or overdue orders hold %.1f percent of all order value", risk),
         level(risk, 40, 15), risk),
        ("lead_time", "avg_lead_time",
         said("From order to delivery takes %.1f days on average", lead), level(lead, 30, 15), lead),
        ("supplier", "fill_rate",
         said("%.1f of 100 ordered units were shipped", fill), level(100 - fill, 15, 5), fill),
    ]
    cards = h.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("category"), F.lit(i).alias("insight"), t.alias("title"),
                 lv.alias("level"), v.cast("double").alias("value"))
        for c, i, t, lv, v in head_rows])).alias("c")).select("c.*")

    drv = dominant_risk_driver_of(marts).filter(F.col("scope_id") == "ALL").select(
        F.lit("risk").alias("category"), F.lit("dominant_driver").alias("insight"),
        F.concat(F.initcap(F.regexp_replace("driver", "_", " ")),
                 F.lit(" orders hold most of the value at risk")).alias("title"),
        F.lit("warning").alias("level"), F.col("driver_revenue").cast("double").alias("value"))
    region = kpi.worst_region_of(marts).select(
        F.lit("risk").alias("category"), F.lit("worst_region").alias("insight"),
        F.concat(F.coalesce("supplier_region", F.lit("Unknown")),
                 F.lit(" suppliers hold more value at risk than any other region")).alias("title"),
        F.lit("warning").alias("level"), F.col("risk_pct").alias("value"))
    top = kpi.risk_concentration_of(marts, 3).select(
        F.lit("supplier").alias("category"),
        F.concat(F.lit("at_risk_supplier_"), F.col("rank")).alias("insight"),
        F.concat(F.coalesce("supplier_name", F.lit("Unknown")),
                 F.lit(" is number "), F.col("rank"), F.lit(" by value at risk")).alias("title"),
        F.when(F.col("risk_pct") > 80, "danger").otherwise("warning").alias("level"),
        F.col("risk_pct").alias("value"))
    slow = kpi.lead_time_by_region_of(marts).filter("is_slowest").select(
        F.lit("lead_time").alias("category"), F.lit("slowest_region").alias("insight"),
        F.concat(F.lit("Deliveries take longest from "), F.coalesce("supplier_region", F.lit("Unknown"))).alias("title"),
        F.lit("warning").alias("level"), F.col("avg_lead_time").alias("value"))
    return reduce(DataFrame.unionByName, [cards, drv, region, top, slow])


def insights(spark, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
             category: str | None = None) -> DataFrame:
    """Generated insight cards (definition gap, risk, lead time, supplier) with
    level; ``category`` keeps one kind of card."""
    cards = insights_of(MartSet.of(spark, data_dir, as_of))
    return cards if category is None else cards.filter(F.col("category") == category)

