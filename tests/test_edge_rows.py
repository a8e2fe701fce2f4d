"""Hand-built rows for the rules that are easy to get wrong: null delivery,
equal dates, split and over-shipment, zero quantity, unknown supplier,
region 'NA', repeated and older versions, no or two canonical definitions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from supplyscope.plans import facts, kpi
from supplyscope.plans.marts import MartSet
from supplyscope.sources.tables import SCHEMAS

D = dt.date
T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2025, 2, 1)


def order(oid, status, qty=10, sup="S1", cust="C1", od=D(2025, 3, 3), promised=D(2025, 3, 10),
          commit=D(2025, 3, 8), price="2.50", updated=T0):
    from decimal import Decimal
    return (oid, cust, "P1", sup, "PL1", od, promised, commit, qty, Decimal(price), status,
            T0, updated)


def ship(sid, oid, shipped=D(2025, 3, 5), eta=D(2025, 3, 9), delivered=D(2025, 3, 9), qty=10,
         carrier="ACME", updated=T0):
    from decimal import Decimal
    return (sid, oid, shipped, eta, delivered, qty, carrier, Decimal("1.00"), T0, updated)


def registry(*canonical_flags):
    rows = []
    for i, flag in enumerate(canonical_flags):
        rows.append((f"M-{i}", "On-Time In-Full", f"Variant {i}", "d", "COUNT(*)", "PERCENTAGE",
                     "HIGHER_IS_BETTER", f"team{i}", "purchase_orders", "order_id", flag, T0, T0))
    return rows


def write_tables(spark, root, orders, shipments, reg=None):
    from decimal import Decimal
    tables = {
        "purchase_orders": orders,
        "shipments": shipments,
        # Made-up dimension rows for the test: supplier S1 in region NA, S2 unknown.
        "suppliers": [("S1", "Supplier One", "Northland", "NA", 0.9, 7, T0, T0)],
        "customers": [("C1", "Customer One", "Enterprise", "Northland", "NA", T0, T0)],
        "plants": [("PL1", "Plant One", "Northland", "NA", 100, T0, T0)],
        "parts": [("P1", "Part One", "Electronics", Decimal("1.00"), 1.0, "HIGH", T0, T0)],
        "metric_registry": reg if reg is not None else registry(True, False),
        "questions": [], "entity_types": [], "relationship_types": [], "lineage_nodes": [],
        "lineage_edges": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.fixture()
def small(spark, tmp_path):
    orders = [
        order("O1", "DELIVERED"),                                   # one on-time shipment
        order("O2", "DELIVERED", qty=10),                           # split shipment 6 + 4
        order("O3", "DELIVERED", qty=5),                            # over-shipped, late
        order("O4", "DELIVERED", qty=0, sup="S2"),                  # zero qty, unknown supplier
        order("O5", "OPEN", promised=D(2025, 12, 1)),               # overdue as of 2026-01-01
        order("O6", "SHIPPED"),                                     # in transit, no delivery
        order("O7", "CANCELLED"),
        order("O8", "SHIPPED", updated=T0), order("O8", "DELIVERED", updated=T1),  # newer wins
        order("O9", "DELIVERED"), order("O9", "DELIVERED"),          # exact repeat
    ]
    shipments = [
        ship("H1", "O1", delivered=D(2025, 3, 10)),                 # equal to promise: on time
        ship("H2a", "O2", qty=6), ship("H2b", "O2", qty=4),
        ship("H3", "O3", qty=7, delivered=D(2025, 3, 12)),
        ship("H4", "O4", qty=1),
        ship("H6", "O6", delivered=None),
        ship("H8", "O8", delivered=None, updated=T0), ship("H8", "O8", updated=T1),
        ship("H9", "O9", delivered=None),                           # delivered order, no date
        ship("H10", "NOPE"),                                        # order does not exist
    ]
    return write_tables(spark, tmp_path, orders, shipments)


def by_id(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_scores(spark, small):
    s = by_id(facts.shipment_scores(spark, small), "shipment_id")
    assert set(s) == {"H1", "H2a", "H2b", "H3", "H4", "H6", "H8", "H9"}
    assert s["H1"]["on_time_erp"] and s["H1"]["in_full"] and s["H1"]["otif_erp"]
    assert not s["H2a"]["in_full"] and not s["H2b"]["in_full"]      # split fails per shipment
    assert s["H3"]["in_full"] and not s["H3"]["on_time_erp"]         # over-shipment is in full
    assert s["H4"]["in_full"]                                        # 1 >= 0
    assert s["H6"]["on_time_erp"] is False and s["H6"]["lead_time_days"] is None
    assert s["H8"]["order_status"] == "DELIVERED" and s["H8"]["lead_time_days"] == 6
    assert s["H1"]["lead_time_days"] == 7
    # on-time verdicts: H1 erp yes (equal), logistics 10 > 9 no -> conflicted
    assert s["H1"]["conflicted"]


def test_erp_mart_and_fill(spark, small):
    m = MartSet.of(spark, small)
    erp = m.erp_otif.collect()
    by_sup = {r["supplier_id"]: r for r in erp}
    s1 = by_sup["S1"]
    # Delivered with a date: H1, H2a, H2b, H3, H8 (S1) and H4 (S2); H9 has no date.
    assert s1["total_shipments"] == 5 and s1["total_orders"] == 4
    assert s1["supplier_region"] == "NA" and by_sup["S2"]["supplier_name"] is None
    assert s1["otif_rate"] == round(100 * s1["otif_count"] / 5, 2)
    fill = by_id(facts.order_fill(spark, small), "order_id")
    assert fill["O2"]["total_shipped"] == 10 and fill["O2"]["is_fully_filled"]
    assert fill["O2"]["shipment_count"] == 2 and fill["O2"]["shortfall_qty"] == 0
    assert fill["O3"]["total_shipped"] == 7 and fill["O3"]["shortfall_qty"] == 0
    fr = m.fill_rate.filter(F.col("supplier_id") == "S1").collect()[0]
    assert fr["fill_rate"] > 100 or fr["total_qty_shipped"] >= fr["total_qty_ordered"]


def test_risk_flags(spark, small):
    r = by_id(facts.order_risk(spark, small), "order_id")
    assert "O7" not in r
    assert r["O5"]["is_overdue_open"] and r["O5"]["is_at_risk"] and r["O5"]["shipment_count"] == 0
    assert r["O3"]["is_late_delivery"] and not r["O3"]["is_short_shipped"]
    assert r["O6"]["is_short_shipped"] is False and r["O6"]["total_shipped"] == 10
    assert r["O9"]["latest_delivery_date"] is None and not r["O9"]["is_late_delivery"]
    mart = MartSet.of(spark, small).revenue_at_risk
    tot = mart.agg(F.sum("revenue_at_risk"), F.sum("late_delivery_revenue"),
                   F.sum("overdue_open_revenue")).collect()[0]
    # An order's value counts once even with several flags.
    assert tot[0] <= tot[1] + tot[2] + mart.agg(F.sum("short_shipped_revenue")).collect()[0][0]


@pytest.mark.parametrize("flags,expect_rows", [((False, False), 0), ((True, True), 1),
                                                ((True, False), 1)])
def test_canonical_selection(spark, tmp_path, flags, expect_rows):
    root = write_tables(spark, tmp_path, [order("O1", "DELIVERED")], [ship("H1", "O1")],
                        registry(*flags))
    rows = MartSet.of(spark, root).canonical_otif.collect()
    assert len(rows) == expect_rows
    if rows:
        assert rows[0]["canonical_metric_id"] == "M-0"


def test_headline_on_empty_marts_is_zero(spark, tmp_path):
    root = write_tables(spark, tmp_path, [order("O1", "CANCELLED")], [])
    h = kpi.kpi_headline(spark, root).collect()[0]
    assert h["erp_otif"] == 0.0 and h["risk_pct"] == 0.0 and h["active_suppliers"] == 0
    assert float(h["revenue_at_risk"]) == 0.0
