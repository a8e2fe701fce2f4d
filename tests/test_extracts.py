"""Extract round trip, registry checks, registry filters and small results."""

from decimal import Decimal

import pytest

from supplyscope.plans import governance
from supplyscope.sources.inputs import Inputs


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_registry_checks(spark, sf001):
    got = {r["metric_id"]: r for r in governance.registry_checks(spark, sf001).collect()}
    reg = Inputs(spark, sf001).registry.collect()
    assert set(got) == {r["metric_id"] for r in reg}
    for r in reg:
        cols = [c.strip() for c in r["source_columns"].split(",")]
        tables = [t.strip() for t in r["source_tables"].split(",")]
        have = {c.lower() for t in tables for c in Inputs(spark, sf001).raw(t).columns}
        missing = sorted(c.lower() for c in set(cols) if c.lower() not in have)
        assert (got[r["metric_id"]]["missing_columns"] or "") == ",".join(missing)
        assert got[r["metric_id"]]["status"] == ("ok" if not missing else "failed")
