"""Streaming pipelines equal their batch definitions, under shuffled arrival,
replayed files and a restart part way through."""

from pyspark.sql import functions as F

from supplyscope.operators.versions import latest_version
from supplyscope.plans import facts, rules
from supplyscope.sources.tables import read_table
from supplyscope.streaming import pipelines


def current_orders(spark, folder):
    return latest_version(read_table(spark, folder, "purchase_orders"), "order_id")


def _same(a, b):
    cols = a.columns
    x, y = a.select(*cols), b.select(*cols)
    assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def _split(df, parts, salt):
    """Arrival files: rows spread over ``parts`` files by a hash, newest versions
    not necessarily last."""
    key = F.pmod(F.xxhash64(*df.columns, F.lit(salt)), F.lit(parts))
    return [df.filter(key == i) for i in range(parts)]


def test_shipment_stream_with_restart(spark, odd_dir, tmp_path):
    ships = read_table(spark, odd_dir, "shipments")
    src = tmp_path / "src"
    files = _split(ships, 4, "s")
    for i, part in enumerate(files[:2]):
        part.coalesce(1).write.parquet(str(src / f"batch{i}"))
    orders = current_orders(spark, odd_dir)
    root = str(tmp_path / "run")
    # First run sees two arrival folders, one file per trigger.
    pipelines.run_shipment_scoring(spark, f"{src}/*", orders, root, glob="*.parquet",
                                   files_per_trigger=1)
    # More files land, including a replay of the first; the run resumes.
    for i, part in enumerate(files[2:] + files[:1]):
        part.coalesce(1).write.parquet(str(src / f"batch{i + 2}"))
    h = pipelines.run_shipment_scoring(spark, f"{src}/*", orders, root, glob="*.parquet",
                                       files_per_trigger=1)
    _same(h.scores(), facts.shipment_scores(spark, odd_dir))
    expected = (facts.shipment_scores(spark, odd_dir)
                .filter((F.col("order_status") == "DELIVERED") & F.col("lead_time_days").isNotNull())
                .groupBy("order_month", "supplier_id")
                .agg(F.count(F.lit(1)).alias("total_shipments"),
                     F.count_if("otif_erp").alias("otif_count")))
    got = h.monthly_otif().select("order_month", "supplier_id", "total_shipments", "otif_count")
    _same(got, expected)


def test_question_stream(spark, odd_dir, tmp_path):
    qs = read_table(spark, odd_dir, "questions")
    src = tmp_path / "src"
    for i, part in enumerate(_split(qs, 3, "q")):
        part.coalesce(1).write.parquet(str(src / f"b{i}"))
    h = pipelines.run_question_routing(spark, f"{src}/*", str(tmp_path / "run"), glob="*.parquet",
                                       files_per_trigger=1)
    _same(h.result(), rules.question_intents(spark, odd_dir))


def test_replayed_batch_changes_nothing(spark, odd_dir, tmp_path):
    ships = read_table(spark, odd_dir, "shipments")
    parts = _split(ships, 2, "r")
    orders = current_orders(spark, odd_dir)
    h = pipelines.ShipmentScoring(spark, orders, str(tmp_path / "state"))
    h(parts[0], 0)
    h(parts[1], 1)
    first = h.monthly_otif()
    scores = h.scores()
    h(parts[1], 1)  # the same batch id again, as after a stop before the checkpoint
    _same(h.monthly_otif(), first)
    _same(h.scores(), scores)
    _same(h.scores(), facts.shipment_scores(spark, odd_dir))


def test_folder_tables_and_late_orders(spark, odd_dir, tmp_path):
    """Part files in a table folder are read; shipments are scored once their order arrives,
    also in a run without new shipments."""
    ships = read_table(spark, odd_dir, "shipments")
    ships.repartition(3).write.parquet(str(tmp_path / "in/shipments.parquet"))
    current = current_orders(spark, odd_dir)
    half = current.filter(F.crc32(F.col("order_id").cast("binary")) % 2 == 0)
    args = str(tmp_path / "in"), str(tmp_path / "run")
    first = pipelines.run_shipment_scoring(spark, args[0], half, args[1])
    seen = first.scores().count()
    h = pipelines.run_shipment_scoring(spark, args[0], current, args[1])
    assert 0 < seen < h.scores().count()
    _same(h.scores(), facts.shipment_scores(spark, odd_dir))
    assert (h.monthly_otif().agg(F.sum("total_shipments")).first()[0]
            == h.scores().filter("order_status = 'DELIVERED' and lead_time_days is not null").count())
