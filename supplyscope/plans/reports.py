"""Publish all dashboard reports from one mart build, so that every page agrees."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from supplyscope.plans import governance, kpi, rules
from supplyscope.plans.jobs import build_marts
from supplyscope.plans.marts import StoredMarts
from supplyscope.session import new_work_dir
from supplyscope.sources.store import PartitionedTable

AT_ONCE = 6


def dashboard_reports(marts: StoredMarts) -> dict[str, DataFrame]:
    """Every dashboard report over one stored build, with default parameters."""
    return {
        "kpi_headline": kpi.headline_of(marts),
        "kpi_sliced": kpi.headline_of(kpi.slice_marts(marts, supplier_regions=("APAC", "NA"),
                                                      customer_segments=("Enterprise",))),
        "kpi_otif_by_definition": kpi.otif_by_definition_of(marts),
        "kpi_long": kpi.kpi_long_of(marts),
        "kpi_status": rules.kpi_status_of(marts),
        "entity_status": rules.entity_status_of(marts),
        "top_suppliers_risk": kpi.top_suppliers_risk_of(marts),
        "risk_by_type": kpi.risk_by_type_of(marts),
        "risk_concentration": kpi.risk_concentration_of(marts),
        "worst_region": kpi.worst_region_of(marts),
        "trend_lead_time": kpi.trend_lead_time_of(marts),
        "trend_conflict": kpi.trend_conflict_of(marts),
        "conflict_headline": kpi.conflict_headline_of(marts),
        "definition_trend_long": kpi.definition_trend_long_of(marts),
        "conflict_by_supplier": kpi.conflict_by_supplier_of(marts),
        "conflict_by_region": kpi.conflict_by_region_of(marts),
        "reliability_vs_spread": kpi.reliability_vs_spread_of(marts),
        "spread_quartiles": kpi.spread_quartiles_of(marts),
        "supplier_risk_profile": kpi.supplier_risk_profile_of(marts),
        "portfolio_totals": kpi.portfolio_totals_of(marts),
        "risk_trend_long": kpi.risk_trend_long_of(marts),
        "region_risk_profile": kpi.region_risk_profile_of(marts),
        "risk_heatmap": kpi.risk_heatmap_of(marts),
        "value_vs_risk": kpi.value_vs_risk_of(marts),
        "dominant_risk_driver": rules.dominant_risk_driver_of(marts),
        "lead_time_by_region": kpi.lead_time_by_region_of(marts),
        "lead_time_range": kpi.lead_time_range_of(marts),
        "supplier_otif_league": kpi.supplier_otif_league_of(marts),
        "otif_detail": kpi.otif_detail_of(marts),
        "fill_detail": kpi.fill_detail_of(marts),
        "filter_options": governance.filter_options_of(marts),
        "threshold_alerts": rules.threshold_alerts_of(marts),
        "entity_alerts": rules.entity_alerts_of(marts),
        "alert_counts": rules.alert_counts_of(marts),
        "dashboard_alerts": rules.dashboard_alerts_of(marts),
        "scenario_projection": rules.scenario_projection_of(marts, rules.scenario_table(marts.spark)),
        "definition_drift": governance.definition_drift_of(marts),
        "question_answers": rules.question_answers_of(marts, marts.inputs.raw("questions")),
    }


def publish_reports(spark, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the marts, write each report from them and publish all reports at once.

    Readers follow the publication record, which is replaced last, so they never see
    reports of two builds together. Returns the row count of every report.
    """
    out_dir = out_dir or new_work_dir(spark, "reports")
    marts = build_marts(spark, data_dir, f"{out_dir}/marts")
    folder = f"{out_dir}/reports/{uuid.uuid4().hex}"
    marts = marts.summed(f"{out_dir}/kpi_sums/{uuid.uuid4().hex}")

    def write(report: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = report
        seen = Observation(name)
        df.observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/{name}")
        return name, seen.get["n"]

    # Reports are small beside the build; several at a time keep the executors busy.
    with ThreadPoolExecutor(AT_ONCE) as pool:
        counts = list(pool.map(write, dashboard_reports(marts).items()))
    PartitionedTable(spark, f"{out_dir}/published").commit(
        spark.createDataFrame([(folder,)], "folder string"), "reports")
    return spark.createDataFrame(counts, "report_name string, row_count bigint")
