"""Catalogue of the runnable reports and jobs, by name.

Each entry takes ``(spark, data_dir)`` and returns a DataFrame; parameters
keep their documented defaults. ``python -m supplyscope NAME DATA_DIR``
runs one of them.
"""

from __future__ import annotations

from supplyscope.plans import (facts, governance, history, kpi, lineage, marts,
                               network, operations, reports, rules, suppliers)
from supplyscope.streaming import pipelines

QUERIES = {
    "shipment_scores": facts.shipment_scores,
    "order_fill": facts.order_fill,
    "order_risk": facts.order_risk,
    "mart_erp_otif": marts.mart_erp_otif,
    "mart_logistics_otif": marts.mart_logistics_otif,
    "mart_supplier_otif": marts.mart_supplier_otif,
    "mart_canonical_otif": marts.mart_canonical_otif,
    "mart_lead_time": marts.mart_lead_time,
    "mart_fill_rate": marts.mart_fill_rate,
    "mart_revenue_at_risk": marts.mart_revenue_at_risk,
    "kpi_otif_by_definition": kpi.kpi_otif_by_definition,
    "kpi_headline": kpi.kpi_headline,
    "kpi_sliced": kpi.kpi_sliced,
    "kpi_long": kpi.kpi_long,
    "top_suppliers_risk": kpi.top_suppliers_risk,
    "risk_by_type": kpi.risk_by_type,
    "trend_lead_time": kpi.trend_lead_time,
    "trend_conflict": kpi.trend_conflict,
    "worst_region": kpi.worst_region,
    "risk_concentration": kpi.risk_concentration,
    "conflict_headline": kpi.conflict_headline,
    "definition_trend_long": kpi.definition_trend_long,
    "conflict_by_supplier": kpi.conflict_by_supplier,
    "conflict_by_region": kpi.conflict_by_region,
    "reliability_vs_spread": kpi.reliability_vs_spread,
    "spread_quartiles": kpi.spread_quartiles,
    "supplier_risk_profile": kpi.supplier_risk_profile,
    "risk_trend_long": kpi.risk_trend_long,
    "region_risk_profile": kpi.region_risk_profile,
    "risk_heatmap": kpi.risk_heatmap,
    "value_vs_risk": kpi.value_vs_risk,
    "lead_time_by_region": kpi.lead_time_by_region,
    "supplier_otif_league": kpi.supplier_otif_league,
    "otif_detail": kpi.otif_detail,
    "fill_detail": kpi.fill_detail,
    "lead_time_range": kpi.lead_time_range,
    "portfolio_totals": kpi.portfolio_totals,
    "filter_options": governance.filter_options,
    "table_counts": governance.table_counts,
    "column_profile": governance.column_profile,
    "approx_column_profile": governance.approx_column_profile,
    "glossary": governance.glossary,
    "canonical_metric": governance.canonical_metric,
    "metric_eval": governance.metric_eval,
    "definition_drift": governance.definition_drift,
    "key_checks": governance.key_checks,
    "ref_checks": governance.ref_checks,
    "cardinality_checks": governance.cardinality_checks,
    "ontology_search": governance.ontology_search,
    "table_search": governance.table_search,
    "lineage_summary": lineage.lineage_summary,
    "layer_flows": lineage.layer_flows,
    "upstream": lineage.upstream,
    "impact_closure": lineage.impact_closure,
    "lineage_depth": lineage.lineage_depth,
    "orphans": lineage.orphans,
    "kpi_status": rules.kpi_status,
    "entity_status": rules.entity_status,
    "threshold_alerts": rules.threshold_alerts,
    "entity_alerts": rules.entity_alerts,
    "alert_counts": rules.alert_counts,
    "dashboard_alerts": rules.dashboard_alerts,
    "dominant_risk_driver": rules.dominant_risk_driver,
    "question_intents": rules.question_intents,
    "question_answers": rules.question_answers,
    "scenario_projection": rules.scenario_projection,
    "insights": rules.insights,
    "approx_lead_time_percentiles": kpi.approx_lead_time_percentiles,
    "late_arrivals": kpi.late_arrivals,
    "stream_shipment_scores": pipelines.stream_shipment_scores,
    "stream_monthly_otif": pipelines.stream_monthly_otif,
    "stream_question_routing": pipelines.stream_question_routing,
    "stream_late_warnings": pipelines.stream_late_warnings,
    "network_edges": network.network_edges,
    "network_slice": network.network_slice,
    "supplier_scorecard": kpi.supplier_scorecard,
    "registry_checks": governance.registry_checks,
    "supplier_otif_trend": kpi.supplier_otif_trend,
    "carrier_scorecard": suppliers.carrier_scorecard,
    "supplier_outage_impact": suppliers.supplier_outage_impact,
    "promise_calibration": suppliers.promise_calibration,
    "mart_history": history.mart_history,
    "otif_restatement": history.otif_restatement,
    "impact_severity": lineage.impact_severity,
    "network_totals": network.network_totals,
    "registry_overview": governance.registry_overview,
    "publish_reports": reports.publish_reports,
    "alert_history": history.alert_history,
    "order_history": history.order_history,
    "join_coverage": governance.join_coverage,
    "delay_causes": operations.delay_causes,
    "expedite_list": operations.expedite_list,
    "part_shortages": operations.part_shortages,
    "plant_overload": operations.plant_overload,
}
