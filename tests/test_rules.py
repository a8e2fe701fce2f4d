"""Rule outputs re-derived in plain Python from the KPI rows they read."""

import re

import pytest

from supplyscope.plans import kpi, rules
from supplyscope.plans.marts import MartSet


@pytest.fixture(scope="module")
def marts(spark):
    from conftest import data_root
    return MartSet.of(spark, f"{data_root()}/sf0.01")


@pytest.fixture(scope="module")
def head(marts):
    return kpi.headline_of(marts).collect()[0].asDict()


def band(metric, v):
    if metric in ("erp_otif", "logistics_otif", "supplier_otif"):
        return "critical" if v < 30 else "warning" if v < 70 else "healthy"
    if metric == "conflict_rate":
        return "critical" if v > 50 else "warning" if v > 25 else "healthy"
    if metric == "risk_pct":
        return "critical" if v > 70 else "warning" if v > 40 else "healthy"
    if metric == "fill_rate":
        return "healthy" if v > 95 else "warning"
    return "healthy" if v < 15 else "warning"


def test_status_bands(marts):
    long = kpi.kpi_long_of(marts).collect()
    status = {(r["scope"], r["entity"], r["metric"]): r["status"]
              for r in rules.entity_status_of(marts).collect()}
    overall = {r["metric"]: r["status"] for r in rules.kpi_status_of(marts).collect()}
    for r in long:
        want = band(r["metric"], r["value"])
        if r["scope"] == "overall":
            assert overall[r["metric"]] == want
        else:
            assert status[(r["scope"], r["entity"], r["metric"])] == want
    assert len(status) == sum(1 for r in long if r["scope"] != "overall")


def test_threshold_and_dashboard_alerts(marts, head):
    got = {r["alert"]: (r["severity"], r["value"]) for r in rules.threshold_alerts_of(marts).collect()}
    want = {}
    c, r = head["conflict_rate"], head["risk_pct"]
    if c > 50 or c > 40:
        want["conflict"] = ("danger" if c > 50 else "warning", c)
    if r > 70 or r > 56:
        want["revenue_risk"] = ("danger" if r > 70 else "warning", r)
    if head["erp_otif"] < 40:
        want["erp_otif"] = ("danger", head["erp_otif"])
    if head["avg_lead_time"] > 15:
        want["lead_time"] = ("warning", head["avg_lead_time"])
    want["fill_rate"] = ("warning" if head["fill_rate"] < 95 else "info", head["fill_rate"])
    assert got == want
    dash = {r["alert"]: r for r in rules.dashboard_alerts_of(marts).collect()}
    top = kpi.top_suppliers_risk_of(marts).collect()
    assert ("conflict" in dash) == (c > 50)
    assert ("revenue_risk" in dash) == (r > 70)
    assert ("erp_otif" in dash) == (head["erp_otif"] < 30)
    assert dash["worst_supplier"]["entity"] == top[0]["supplier_name"]


def test_entity_alerts_and_counts(marts):
    league = kpi.supplier_otif_league_of(marts).collect()
    low = [r for r in league if r["otif"] is not None and r["otif"] < 40]
    got = rules.entity_alerts_of(marts).collect()
    sup = [r for r in got if r["alert"] == "supplier_otif"]
    if low:
        worst = min(low, key=lambda r: r["rank"])
        assert sup[0]["entity"] == worst["supplier_name"] and sup[0]["affected"] == len(low)
    else:
        assert not sup
    regions = kpi.lead_time_by_region_of(marts).collect()
    slow = {r["supplier_region"] for r in regions if r["avg_lead_time"] is not None
            and r["avg_lead_time"] > 15}
    assert {r["entity"] for r in got if r["alert"] == "regional_lead_time"} == slow
    counts = {r["severity"]: r["alerts"] for r in rules.alert_counts_of(marts).collect()}
    every = rules.threshold_alerts_of(marts).collect() + got
    assert counts == {s: sum(1 for r in every if r["severity"] == s)
                      for s in ("danger", "warning", "info")}


def test_scenarios(marts, head):
    rows = {(r["scenario"], r["metric"]): r for r in rules.scenario_projection_of(
        marts, rules.scenario_table(marts.inputs.spark)).collect()}
    assert len(rows) == 18
    for name, d, c, lc, f in rules.DEFAULT_SCENARIOS:
        o = head["erp_otif"]
        o2 = min(o + d, 100.0)
        assert rows[(name, "erp_otif")]["projected"] == pytest.approx(o2)
        assert rows[(name, "conflict_rate")]["projected"] == pytest.approx(
            max(head["conflict_rate"] - c, 0.0))
        assert rows[(name, "lead_time")]["projected"] == pytest.approx(
            head["avg_lead_time"] * (1 - lc / 100))
        assert rows[(name, "fill_rate")]["projected"] == pytest.approx(min(head["fill_rate"] + f, 100))
        rar = float(head["revenue_at_risk"])
        rar2 = 0.0 if o >= 100 else rar * (100 - o2) / (100 - o)
        assert rows[(name, "revenue_at_risk")]["projected"] == pytest.approx(rar2)
        assert rows[(name, "revenue_at_risk")]["label"] == ("improvement" if rar2 < rar else
                                                            "decline" if rar2 > rar else "unchanged")


def test_dominant_driver(marts):
    prof = kpi.supplier_risk_profile_of(marts).collect()
    got = {r["scope_id"]: r for r in rules.dominant_risk_driver_of(marts).collect()}

    def drive(late, short, over):
        if late >= short and late >= over:
            return "late_delivery", late
        if short >= over:
            return "short_shipped", short
        return "overdue_open", over

    for p in prof:
        d, v = drive(p["late_delivery_revenue"], p["short_shipped_revenue"], p["overdue_open_revenue"])
        assert (got[p["supplier_id"]]["driver"], got[p["supplier_id"]]["driver_revenue"]) == (d, v)
    tot = [sum(p[c] for p in prof) for c in
           ("late_delivery_revenue", "short_shipped_revenue", "overdue_open_revenue")]
    assert got["ALL"]["driver"] == drive(*tot)[0]


def test_intent_routing_matches_python_regex(spark, marts):
    qs = marts.inputs.raw("questions").dropDuplicates(["question_id"]).collect()
    got = {r["question_id"]: r["intent"]
           for r in rules.question_intents_of(marts.inputs.raw("questions")).collect()}
    assert len(got) == len(qs)
    for q in qs:
        text = q["question_text"]
        want = "unknown"
        if text and "\r" not in text and "\u2028" not in text and "\u2029" not in text \
                and "\x85" not in text and not text.endswith("\n"):
            for intent, pats in rules.INTENT_PATTERNS:
                if any(re.search(p, text, re.IGNORECASE | re.ASCII) for p in pats):
                    want = intent
                    break
            assert got[q["question_id"]] == want, text


def test_routing_examples(spark):
    # Made-up questions for the test.
    rows = [(1, "Please interpret otif"), (2, "Which supplier has the highest risk?"),
            (3, "revenue\nat risk"), (4, None), (5, ""), (6, "How LONG does delivery take")]
    df = spark.createDataFrame(rows, "question_id long, question_text string")
    got = {r["question_id"]: r["intent"] for r in rules.question_intents_of(df).collect()}
    assert got == {1: "erp_otif", 2: "revenue_at_risk_top", 3: "unknown", 4: "unknown",
                   5: "unknown", 6: "lead_time"}


def test_answers_carry_one_fact(marts):
    answers = rules.question_answers_of(marts, marts.inputs.raw("questions")).collect()
    facts = {(r["intent"]): r for r in rules.answer_facts_of(marts).collect()}
    for a in answers:
        if a["intent"] in ("unknown", "otif_explain"):
            assert a["fact"] is None and a["value"] is None
        else:
            assert a["fact"] == facts[a["intent"]]["fact"]
            assert a["value"] == facts[a["intent"]]["value"]


def test_insights_have_levels(marts, head):
    rows = rules.insights_of(marts).collect()
    assert {r["category"] for r in rows} >= {"definition_gap", "risk", "lead_time", "supplier"}
    assert {r["level"] for r in rows} <= {"danger", "warning", "success"}
    cards = {r["insight"]: r for r in rows}
    spread = head["supplier_otif"] - head["erp_otif"]
    assert cards["otif_spread"]["value"] == pytest.approx(spread)
    assert cards["otif_spread"]["level"] == ("danger" if spread > 30 else "warning")
    e = head["erp_otif"]
    assert cards["erp_otif"]["level"] == ("danger" if e < 30 else "warning" if e < 70 else "success")
    lead = head["avg_lead_time"]
    assert cards["avg_lead_time"]["level"] == ("success" if lead < 15 else "warning")
    top = kpi.risk_concentration_of(marts, 3).collect()
    for r in top:
        card = cards[f"at_risk_supplier_{r['rank']}"]
        assert card["level"] == ("danger" if r["risk_pct"] is not None and r["risk_pct"] > 80
                                 else "warning")
    slow = [r for r in kpi.lead_time_by_region_of(marts).collect() if r["is_slowest"]]
    assert cards["slowest_region"]["value"] == slow[0]["avg_lead_time"]
