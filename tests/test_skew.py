"""Reports stay exact when one supplier and one customer hold a third of the orders."""

import shutil

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_for
from supplyscope.plans import sql_text
from supplyscope.queries import QUERIES
from supplyscope.sources.tables import INPUT_TABLES, read_table

NAMES = ["mart_erp_otif", "mart_lead_time", "mart_revenue_at_risk", "kpi_headline",
         "supplier_risk_profile", "approx_lead_time_percentiles"]


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    from conftest import data_root
    src = f"{data_root()}/odd"
    out = tmp_path_factory.mktemp("skewed")
    for name in INPUT_TABLES:
        if name != "purchase_orders":
            shutil.copy(f"{src}/{name}.parquet", out / f"{name}.parquet")
    orders = read_table(spark, src, "purchase_orders")
    # One made-up hot supplier and customer take every third order id.
    hot = F.pmod(F.xxhash64("order_id"), F.lit(3)) == 0
    skew = (orders.withColumn("supplier_id", F.when(hot, F.lit("SUP-HOT")).otherwise(F.col("supplier_id")))
                  .withColumn("customer_id", F.when(hot, F.lit("CUS-HOT")).otherwise(F.col("customer_id"))))
    skew.coalesce(1).write.parquet(str(out / "purchase_orders.parquet"))
    return str(out)


@pytest.mark.parametrize("name", [n for n in NAMES if n in sql_text.available()])
def test_skewed_matches_sql(spark, skewed, name):
    df = QUERIES[name](spark, skewed)
    assert_same_rows(df, duck_for(skewed).execute(sql_text.sql_for(name)))


def test_hot_supplier_percentiles(spark, skewed):
    rows = {r["supplier_id"]: r for r in QUERIES["approx_lead_time_percentiles"](spark, skewed).collect()}
    assert rows["SUP-HOT"]["shipments"] > 0.25 * sum(r["shipments"] for r in rows.values())
