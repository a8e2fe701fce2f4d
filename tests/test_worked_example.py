"""Reports over five made-up orders, with every expected figure worked out by hand.

| shipment | order | by the promise | by the ETA | shipped in time | in full | lead days |
|----------|-------|----------------|------------|-----------------|---------|-----------|
| H1       | O1    | yes            | no         | yes             | yes     | 8         |
| H2       | O2    | no             | yes        | no              | no      | 12        |
| H3       | O2    | yes            | yes        | yes             | no      | 7         |
| H4       | O3    | no             | no         | yes             | yes     | 12        |
| H5       | O5    | under way      |            | yes             | yes     |           |

O2 and O3 came late, O4 is overdue. Order values are 20, 50, 20, 8 and 18.
"""

from datetime import date
from decimal import Decimal as D

import pytest

from supplyscope.plans import governance, history, kpi, operations, rules
from supplyscope.plans.marts import MartSet
from supplyscope.sources.inputs import Inputs
from supplyscope.sources.tables import SCHEMAS
from supplyscope.streaming.pipelines import ShipmentScoring

JAN, FEB = date(2025, 1, 1), date(2025, 2, 1)


def day(text: str | None) -> date | None:
    return text and date.fromisoformat(f"2025-{text}")


@pytest.fixture(scope="module")
def inputs(spark):
    def order(number, supplier, customer, part, ordered, promised, committed, quantity, price, status):
        return (f"O{number}", customer, part, supplier, "P1", day(ordered), day(promised), day(committed), quantity,
                D(price), status, None, None)

    def shipment(number, order_id, sent, eta, arrived, quantity, carrier):
        return f"H{number}", order_id, day(sent), day(eta), day(arrived), quantity, carrier, D(1), None, None

    rows = {
        "purchase_orders": [
            order(1, "S1", "C1", "A", "01-01", "01-10", "01-05", 10, 2, "DELIVERED"),
            order(2, "S1", "C2", "B", "01-02", "01-12", "01-06", 5, 10, "DELIVERED"),
            order(3, "S2", "C1", "A", "02-01", "02-10", "02-05", 4, 5, "DELIVERED"),
            order(4, "S2", "C1", "A", "02-02", "02-20", "02-08", 8, 1, "OPEN"),
            order(5, "S2", "C2", "B", "02-03", "02-21", "02-09", 6, 3, "SHIPPED")],
        "shipments": [
            shipment(1, "O1", "01-04", "01-08", "01-09", 10, "Fast"), shipment(2, "O2", "01-07", "01-14", "01-14", 3, " fast"),
            shipment(3, "O2", "01-05", "01-09", "01-09", 2, "Slow"), shipment(4, "O3", "02-04", "02-12", "02-13", 4, "SLOW"),
            shipment(5, "O5", "02-08", "02-25", None, 6, "Slow")],
        "suppliers": [("S1", "Alpha", "JP", "APAC", 0.9, 5, None, None), ("S2", "Beta", "DE", "EMEA", 0.5, 5, None, None)],
        "plants": [("P1", "North", "DE", "EMEA", 2, None, None)],
        "customers": [("C1", "X", "Enterprise", "DE", "EMEA", None, None), ("C2", "Y", "SMB", "US", "NA", None, None)],
        "parts": [("A", "Axle", "Mechanical", D(1), 1.0, "HIGH", None, None), ("B", "Bolt", "Mechanical", D(1), 1.0, "LOW", None, None)],
        "metric_registry": [("M1", "On-Time In-Full", "ERP", "", "COUNT(*)", "PERCENTAGE", "", "Sales", "", "", True, None, None)],
    }
    return Inputs(spark, "", {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()})


@pytest.fixture(scope="module")
def marts(inputs):
    return MartSet(inputs)


EXPECTED = {
    kpi.headline_of: [(25.0, 0.0, 60.0, 75.0, 100.0, 9.8, D(78), D(116), pytest.approx(7800 / 116), 2)],
    kpi.otif_by_definition_of: [("ERP", 1, 4, 25.0, 0.0), ("LOGISTICS", 0, 4, 0.0, -25.0), ("SUPPLIER", 3, 5, 60.0, 35.0)],
    kpi.otif_detail_of: [("ERP", 1, 4, 25.0), ("LOGISTICS", 0, 4, 0.0), ("SUPPLIER", 3, 5, 60.0)],
    kpi.worst_region_of: [("APAC", D(50), 71.4)],
    kpi.risk_by_type_of: [("LATE_DELIVERY", 2, D(70)), ("OVERDUE_OPEN", 1, D(8)), ("SHORT_SHIPPED", 0, D(0))],
    kpi.risk_heatmap_of: [("APAC", 0.0, 100.0, None), ("EMEA", 100.0, 0.0, None)],
    kpi.region_risk_profile_of: [(1, "APAC", 2, D(70), D(50), D(50), D(0), D(0), 71.4),
                                 (2, "EMEA", 3, D(46), D(28), D(20), D(0), D(8), 60.9)],
    kpi.value_vs_risk_of: [("S1", "Alpha", "APAC", D(70), 50.0, 60.0, False), ("S2", "Beta", "EMEA", D(46), 66.7, 60.0, True)],
    kpi.portfolio_totals_of: [(2, 5, D(116), 3, D(78), D(70), D(0), D(8), 67.2, D(38))],
    kpi.conflict_headline_of: [(75.0, 3, 4, 25.0, 50.0, 75.0, 50.0)],
    kpi.conflict_by_region_of: [("APAC", 3, 2, 66.7, 66.7, 66.7, 0.0), ("EMEA", 1, 1, 100.0, 0.0, 100.0, 100.0)],
    kpi.definition_trend_long_of: [
        (JAN, "ERP", 66.7, 66.7), (JAN, "Logistics", 66.7, 66.7), (JAN, "Supplier", 66.7, 66.7),
        (FEB, "ERP", 0.0, 100.0), (FEB, "Logistics", 0.0, 100.0), (FEB, "Supplier", 100.0, 100.0)],
    kpi.spread_quartiles_of: [("APAC", 1, *[0.0] * 5), ("EMEA", 1, *[100.0] * 5)],
    kpi.trend_lead_time_of: [(JAN, 9.0, 3), (FEB, 12.0, 1)],
    kpi.lead_time_range_of: [(9.8, 7, 12)],
    kpi.fill_detail_of: [(25, 25, 100.0, 100.0)],
    kpi.supplier_otif_league_of: [(1, "Beta", "EMEA", 1, 0.0), (2, "Alpha", "APAC", 3, 33.3)],
    governance.filter_options_of: [
        ("customer_segment", "Enterprise", 1), ("customer_segment", "SMB", 2), ("plant_name", "North", 1),
        ("supplier_name", "Alpha", 1), ("supplier_name", "Beta", 2), ("supplier_region", "APAC", 1), ("supplier_region", "EMEA", 2)],
    rules.answer_facts_of: [
        ("erp_otif", "otif_rate", 25.0), ("fill_rate", "fill_rate", 100.0), ("lead_time", "avg_lead_time", 9.8),
        ("logistics_otif", "otif_rate", 0.0), ("otif_compare", "conflict_rate", 75.0),
        ("revenue_at_risk_top", "top_supplier_revenue_at_risk", 50.0), ("revenue_at_risk_total", "revenue_at_risk", 78.0),
        ("supplier_otif", "otif_rate", 60.0)],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda r: r.__name__)
def test_report(marts, report):
    assert sorted(map(tuple, report(marts).collect()), key=lambda r: r[:2]) == sorted(EXPECTED[report], key=lambda r: r[:2])


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_sliced_headline(marts):
    row = kpi.headline_of(kpi.slice_marts(marts, supplier_regions=["APAC"], customer_segments=["SMB"])).first()
    assert tuple(row) == (0.0, 0.0, 0.0, 50.0, 100.0, 9.5, D(50), D(50), 100.0, 1)


def test_worklists(inputs):
    as_of = date(2026, 1, 1)
    # H2: one day by the supplier, one never planned for. H4: one day by the carrier, two never planned for.
    assert rows(operations.delay_causes_of(inputs)) == [("S1", "fast", 1, 2, 0, 1, 1, 0), ("S2", "slow", 1, 3, 1, 0, 2, 0)]
    assert rows(operations.expedite_list_of(inputs, as_of)) == [(1, "O4", "S2", "A", "C1", D(8), 1, "S1", 33.33)]
    assert rows(operations.part_shortages_of(inputs, as_of)) == [("A", "Axle", "Mechanical", "HIGH", 0, 1, 8, D(8), True)]
    # Ten wait after the first day, eight are handled by the 13th, and 30 days later none of the rest is left.
    assert rows(operations.plant_overload_of(inputs)) == [
        ("P1", "North", day("01-09"), 12, 600.0, 10), ("P1", "North", day("01-14"), 3, 150.0, 3),
        ("P1", "North", day("02-13"), 4, 200.0, 2)]


def test_alerts_of_two_months(marts):
    found = rows(history.alert_history_of(history.mart_history_of(marts)).filter("alert in ('conflict', 'erp_otif')"))
    assert found == [("S1", "conflict", JAN, JAN, 1, 66.67, False), ("S1", "erp_otif", JAN, JAN, 1, 33.33, False),
                     ("S2", "conflict", FEB, FEB, 1, 100.0, True), ("S2", "erp_otif", FEB, FEB, 1, 0.0, True)]


def test_warning_is_withdrawn_after_delivery(spark, inputs, tmp_path):
    stream = ShipmentScoring(spark, inputs.orders, str(tmp_path))
    stream(inputs.shipments, 0)
    assert rows(stream.late_warnings()) == [("H5", "O5", "C2", "P1", "S2", day("02-21"), day("02-25"), 4, D(18))]
    late = inputs.shipments.filter("shipment_id = 'H5'")
    stream(late.selectExpr(*[{"delivery_date": "date'2025-02-20' AS delivery_date", "updated_at":
                              "timestamp_ntz'2025-02-20 00:00:00' AS updated_at"}.get(c, c) for c in late.columns]), 1)
    stream(late, 2)
    assert rows(stream.late_warnings()) == []


def test_order_versions_added_in_any_order(spark, inputs, tmp_path):
    old = inputs.orders.filter("order_id = 'O1'")
    new = old.selectExpr(*[{"order_status": "'CANCELLED' AS order_status", "updated_at":
                            "timestamp_ntz'2025-03-01 00:00:00' AS updated_at"}.get(c, c) for c in old.columns])
    versions = history.OrderVersions(spark, str(tmp_path))
    for batch in (new, old, new):
        versions.add(batch)
    found = versions.history().orderBy("updated_at").collect()
    assert [(r["order_status"], r["changed_columns"]) for r in found] == [("DELIVERED", None), ("CANCELLED", "order_status")]
    assert found[0]["valid_to"] == found[1]["updated_at"] and found[1]["valid_to"] is None
    assert versions.as_known_at(date(2025, 2, 1)).first()["order_status"] == "DELIVERED"
