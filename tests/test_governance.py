"""Governance reports checked against brute-force versions (DuckDB or Python)."""

import re

import pytest
from pyspark.sql import functions as F

from compare import duck_for
from supplyscope.plans import governance, kpi
from supplyscope.sources.inputs import Inputs
from supplyscope.sources.tables import INPUT_TABLES

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    from conftest import data_root
    return f"{data_root()}/{request.param}"


CURRENT_SQL = """
WITH o AS (SELECT * FROM purchase_orders QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY
      updated_at DESC NULLS LAST, order_id DESC, customer_id DESC, part_id DESC, supplier_id DESC,
      plant_id DESC, order_date DESC, promised_delivery_date DESC, supplier_commitment_date DESC,
      quantity_ordered DESC, unit_price DESC, order_status DESC, created_at DESC NULLS LAST) = 1),
s AS (SELECT * FROM shipments QUALIFY ROW_NUMBER() OVER (PARTITION BY shipment_id ORDER BY
      updated_at DESC NULLS LAST, shipment_id DESC, order_id DESC, ship_date DESC, carrier_eta DESC,
      delivery_date DESC NULLS LAST, quantity_shipped DESC, carrier DESC, shipping_cost DESC,
      created_at DESC NULLS LAST) = 1)
SELECT {expr} FROM o LEFT JOIN s ON o.order_id = s.order_id
"""


def test_metric_eval_matches_duckdb(spark, folder):
    got = {r["metric_id"]: r for r in governance.metric_eval(spark, folder).collect()}
    con = duck_for(folder)
    reg = con.execute(
        "SELECT metric_id, metric_sql FROM metric_registry QUALIFY ROW_NUMBER() OVER "
        "(PARTITION BY metric_id ORDER BY updated_at DESC NULLS LAST, metric_sql DESC) = 1").fetchall()
    assert set(got) == {m for m, _ in reg}
    for metric_id, text in reg:
        duck_text = text.replace("CURRENT_DATE()", "DATE '2026-01-01'")
        try:
            want = con.execute(CURRENT_SQL.format(expr=duck_text)).fetchone()[0]
        except Exception:
            assert got[metric_id]["status"] == "invalid"
            continue
        assert got[metric_id]["status"] == "ok"
        assert want is None and got[metric_id]["value"] is None or \
            abs(float(want) - got[metric_id]["value"]) < 1e-6 * max(1.0, abs(float(want)))


def test_definition_drift_is_registry_minus_mart(spark, sf001):
    drift = governance.definition_drift(spark, sf001).collect()
    assert drift
    head = kpi.kpi_headline(spark, sf001).collect()[0]
    for r in drift:
        assert abs(r["drift"] - (r["registry_value"] - r["mart_value"])) < 1e-9
        if r["metric_name"] == "Revenue At Risk":
            assert abs(r["mart_value"] - float(head["revenue_at_risk"])) < 1e-6


def test_key_checks_match_duckdb(spark, folder):
    con = duck_for(folder)
    want = []
    for eid, t, pk in con.execute("SELECT entity_type_id, source_table, primary_key_column "
                                  "FROM entity_types").fetchall():
        cols = {c[0] for c in con.execute(f"DESCRIBE {t}").fetchall()}
        if pk not in cols:
            want.append((eid, t, "invalid", None, None, None, None, None))
            continue
        rows, nulls = con.execute(f"SELECT COUNT(*), COUNT_IF({pk} IS NULL) FROM {t}").fetchone()
        dk, dr = con.execute(f"SELECT COUNT(*), COALESCE(SUM(n), 0) FROM (SELECT {pk}, COUNT(*) n "
                             f"FROM {t} WHERE {pk} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)").fetchone()
        distinct = con.execute(f"SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})").fetchone()[0]
        status = "ok" if nulls == 0 and dk == 0 else "failed"
        want.append((eid, t, status, rows, nulls, dk, dr, rows - distinct))
    got = [tuple(r) for r in governance.key_checks(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_ref_and_cardinality_checks_match_duckdb(spark, folder):
    con = duck_for(folder)
    ents = con.execute("SELECT DISTINCT entity_type_id, source_table FROM entity_types").fetchall()

    def named(entity, column):
        """The first table of an entity that has the join column."""
        return min((t for e, t in ents if e == entity
                    and column in {c[0] for c in con.execute(f"DESCRIBE {t}").fetchall()}), default=None)

    rels = con.execute(
        "SELECT relationship_id, from_entity_type_id, to_entity_type_id, join_column_from, "
        "join_column_to, cardinality FROM relationship_types").fetchall()
    found = {}
    for kind, check in (("refs", governance.ref_checks), ("cards", governance.cardinality_checks)):
        for r in check(spark, folder).collect():
            found.setdefault((kind, r["relationship_id"]), []).append(r)
    twice = {r[0] for r in rels if len({x for x in rels if x[0] == r[0]}) > 1}
    for rid in {r[0] for r in rels}:
        rows = sum(r[0] == rid for r in rels)
        assert len(found["refs", rid]) == len(found["cards", rid]) == rows
    # Rows of an id with two definitions can't be told apart in the result.
    for rid, fe, te, fc, tc, card in (r for r in rels if r[0] not in twice):
        refs, cards = ({rid: found[kind, rid][0]} for kind in ("refs", "cards"))
        ft, tt = named(fe, fc), named(te, tc)
        if not ft or not tt:
            assert refs[rid]["status"] == "invalid" and cards[rid]["status"] == "invalid"
            continue
        child, orphan_rows, orphan_keys = con.execute(
            f"SELECT (SELECT COUNT(*) FROM {ft}), COUNT(*), COUNT(DISTINCT v) FROM "
            f"(SELECT CAST({fc} AS VARCHAR) v FROM {ft}) c WHERE v IS NOT NULL AND v NOT IN "
            f"(SELECT CAST({tc} AS VARCHAR) FROM {tt} WHERE {tc} IS NOT NULL)").fetchone()
        assert (refs[rid]["child_rows"], refs[rid]["orphan_rows"], refs[rid]["orphan_keys"]) == \
            (child, orphan_rows, orphan_keys)
        mf, mt, jr = con.execute(
            f"WITH f AS (SELECT CAST({fc} AS VARCHAR) v, COUNT(*) n FROM {ft} WHERE {fc} IS NOT NULL GROUP BY 1), "
            f"t AS (SELECT CAST({tc} AS VARCHAR) v, COUNT(*) n FROM {tt} WHERE {tc} IS NOT NULL GROUP BY 1) "
            f"SELECT COALESCE(MAX(f.n), 0), COALESCE(MAX(t.n), 0), COALESCE(SUM(f.n * t.n), 0) "
            f"FROM f JOIN t ON f.v = t.v").fetchone()
        c = cards[rid]
        assert (c["max_from"], c["max_to"], c["joined_rows"]) == (mf, mt, jr)
        observed = ("ONE" if mf <= 1 else "MANY") + "_TO_" + ("ONE" if mt <= 1 else "MANY")
        assert c["observed"] == observed and c["status"] == ("ok" if observed == card else "failed")


def test_table_counts_and_profiles(spark, folder):
    con = duck_for(folder)
    counts = {r["table_name"]: r for r in governance.table_counts(spark, folder).collect()}
    for t in INPUT_TABLES:
        assert counts[t]["row_count"] == con.execute(f"SELECT COUNT(*) FROM {t}").fetchone()[0]
    assert sum(1 for r in counts.values() if r["layer"] == "Gold") == 7
    only_gold = governance.table_counts(spark, folder, layers=["Gold"]).collect()
    assert {r["layer"] for r in only_gold} == {"Gold"}

    exact = {(r["table_name"], r["column_name"]): r
             for r in governance.column_profile(spark, folder).collect()}
    approx = {(r["table_name"], r["column_name"]): r
              for r in governance.approx_column_profile(spark, folder).collect()}
    assert set(exact) == set(approx)
    for (t, c), r in exact.items():
        n, nulls, d = con.execute(f'SELECT COUNT(*), COUNT_IF("{c}" IS NULL), '
                                  f'COUNT(DISTINCT "{c}") FROM {t}').fetchone()
        assert (r["row_count"], r["null_count"], r["distinct_count"]) == (n, nulls, d)
        a = approx[(t, c)]["approx_distinct"]
        assert abs(a - d) <= 1 if d < 20 else abs(a - d) <= 0.05 * d


@pytest.mark.parametrize("q", ["order", "ORDER", "", "(", "sup*"])
def test_ontology_search_is_literal_and_case_blind(spark, sf001, q):
    inputs = Inputs(spark, sf001)
    got = sorted(tuple(r) for r in governance.ontology_search_of(inputs, q).collect())
    want = []
    for kind, table in governance.SEARCH_TABLES:
        df = inputs.raw(table)
        strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        for row in df.collect():
            if q == "" or any(row[c] is not None and q.lower() in row[c].lower() for c in strings):
                want.append((kind, row[0]))
    assert got == sorted(want)
    assert got == sorted(tuple(r) for r in governance.ontology_search_of(inputs, q.swapcase()).collect())


def test_table_search_matches_rendered_text(spark, sf001, tmp_path):
    pattern = r"gmbh|k\.k\."
    got = governance.table_search(spark, sf001, pattern, out_dir=str(tmp_path))
    sup = Inputs(spark, sf001).raw("suppliers")
    rendered = sup.select(*[F.col(c).cast("string").alias(c) for c in sup.columns]).collect()
    rx = re.compile(pattern, re.IGNORECASE)
    want = sum(1 for r in rendered if any(v is not None and rx.search(v) for v in r))
    assert got.count() == want
    written = spark.read.option("header", True).csv(f"{tmp_path}/matches")
    assert written.count() == want and written.columns == sup.columns


def test_approx_percentiles_rank_bound(spark, sf001):
    from supplyscope.plans.facts import ORDER_COLUMNS, score_shipments
    inputs = Inputs(spark, sf001)
    got = {r["supplier_id"]: r for r in kpi.approx_lead_time_percentiles(spark, sf001).collect()}
    scored = score_shipments(inputs.orders.select(*ORDER_COLUMNS), inputs.shipments)
    rows = (scored.filter((F.col("order_status") == "DELIVERED") & F.col("lead_time_days").isNotNull())
            .groupBy("supplier_id").agg(F.sort_array(F.collect_list("lead_time_days")).alias("v"))
            .collect())
    assert set(got) == {r["supplier_id"] for r in rows}
    for r in rows:
        v, n = r["v"], len(r["v"])
        g = got[r["supplier_id"]]
        assert g["shipments"] == n
        for value, p in [(g["approx_median"], 0.5), (g["approx_p95"], 0.95)]:
            assert value in v
            lo = v.index(value) + 1
            hi = n - v[::-1].index(value)
            target = p * n
            slack = 0.01 * n + 1
            assert lo - slack <= target <= hi + slack
