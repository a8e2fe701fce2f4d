"""Orders are joined with their shipments once; facts, marts and histories follow without moving rows."""

import pytest
from supplyscope.plans.history import ALERTS, alert_history_of, mart_history_of
from supplyscope.plans.marts import KEYS, MART_NAMES, MartSet


@pytest.fixture(scope="module")
def gathered(spark, odd_dir, tmp_path_factory):
    return MartSet.of(spark, odd_dir).gathered(str(tmp_path_factory.mktemp("gathered") / "orders"))


def dealt_by(df) -> list[str]:
    """Exchanges by key, except that of the metric registry with its few rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "metric_id" not in line]


@pytest.mark.parametrize("keys", [KEYS, ["supplier_id", "order_month"]])
@pytest.mark.parametrize("name", MART_NAMES)
def test_measures_need_no_exchange(gathered, name, keys):
    found = gathered.measures(name, keys)
    assert dealt_by(found) == [] and found.columns[:len(keys)] == keys


@pytest.mark.parametrize("name", ["mart_erp_otif", "mart_supplier_otif", "mart_canonical_otif", "mart_lead_time"])
def test_orders_are_counted_without_grouping_by_order(gathered, name):
    plan = gathered.measures(name, KEYS)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate(key" in line and "order_id" in line]


def test_histories_move_measures_only(gathered):
    history = mart_history_of(gathered)
    assert all("hashpartitioning(mart" in line for line in dealt_by(history))
    alerts = dealt_by(alert_history_of(history, ALERTS))
    assert alerts and not any("order_id" in line or "customer" in line for line in alerts)


def test_supplier_groups_do_not_change_the_marts(spark, odd_dir, tmp_path):
    plain = MartSet.of(spark, odd_dir)
    many = plain.gathered(str(tmp_path / "orders"), stored_orders=40_000_000)
    for name in MART_NAMES:
        a, b = plain.by_name(name), many.by_name(name)
        assert a.columns == b.columns
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
