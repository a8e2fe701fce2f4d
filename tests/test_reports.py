"""Measure history, the published dashboard reports and the extract round trip."""

from collections import defaultdict

import pytest

from supplyscope.plans import history, kpi, marts, reports, rules
from supplyscope.sources.store import PartitionedTable


def test_measure_history_follows_the_mart(spark, sf001):
    counts = defaultdict(lambda: [0, 0])
    for r in marts.mart_erp_otif(spark, sf001).collect():
        counts[r["supplier_id"], r["order_month"]][0] += r["otif_count"]
        counts[r["supplier_id"], r["order_month"]][1] += r["total_shipments"]
    got = {(r["supplier_id"], r["order_month"]): r for r in history.mart_history(spark, sf001)
           .filter("mart = 'mart_erp_otif' and measure = 'otif_rate'").collect()}
    assert set(got) == set(counts)
    for (supplier, month), row in got.items():
        good, n = counts[supplier, month]
        assert row["value"] == pytest.approx(100 * good / n, abs=0.00501)
        before = month.replace(year=month.year - (month.month == 1), month=(month.month - 2) % 12 + 1)
        want = got.get((supplier, before))
        assert row["previous_value"] == (want and want["value"])
        assert row["change"] == (want and row["value"] - want["value"])


def test_published_reports_equal_reports_on_fresh_marts(spark, odd_dir, tmp_path):
    counts = {r["report_name"]: r["row_count"]
              for r in reports.publish_reports(spark, odd_dir, str(tmp_path)).collect()}
    folder = PartitionedTable(spark, f"{tmp_path}/published").read().first()["folder"]
    for name, report in {"kpi_headline": kpi.kpi_headline, "alert_counts": rules.alert_counts,
                         "supplier_otif_league": kpi.supplier_otif_league}.items():
        stored, fresh = spark.read.parquet(f"{folder}/{name}"), report(spark, odd_dir)
        assert stored.count() == counts[name]
        assert stored.exceptAll(fresh).isEmpty() and fresh.exceptAll(stored).isEmpty()
