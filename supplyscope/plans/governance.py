"""Governance: metric registry, glossary, formula evaluation and drift,
key / reference / cardinality checks, table inventory and column profiles.

The metadata tables (registry, entity and relationship types) are small and
fixed in size. Where a metadata row names a table, a column or a formula,
that row is read on the driver to build the Spark plan for it; the data those
plans scan is never collected.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyscope.functions.rates import label_case, pct, ratio
from supplyscope.operators.numbering import number_rows
from supplyscope.plans.facts import DEFAULT_AS_OF
from supplyscope.plans.marts import MART_NAMES, MartSet
from supplyscope.sources.inputs import Inputs
from supplyscope.sources.tables import INPUT_TABLES, METADATA_TABLES, RAW_TABLES

# Tables an entity type may point at.
ENTITY_TABLES = ["purchase_orders", "shipments", "suppliers", "parts", "customers", "plants"]


# ---------------------------------------------------------------- registry

def glossary_of(registry: DataFrame) -> DataFrame:
    w = Window.orderBy(F.col("metric_name").asc_nulls_last(),
                       F.col("is_canonical").desc_nulls_last(), F.col("metric_id").asc_nulls_last())
    return registry.select(
        F.row_number().over(w).alias("position"), "metric_id", "metric_name", "metric_variant",
        "owner_team", "description", "is_canonical",
        label_case("unit").alias("unit_label"), label_case("direction").alias("direction_label"))


def glossary(spark, data_dir: str) -> DataFrame:
    """Registered metrics by name, canonical definition first, with readable labels."""
    return glossary_of(Inputs(spark, data_dir).raw("metric_registry"))


def canonical_metric_of(registry: DataFrame) -> DataFrame:
    canon = F.when(F.col("is_canonical"), F.struct("metric_id", "metric_variant", "owner_team"))
    agg = registry.groupBy("metric_name").agg(
        F.count(F.lit(1)).alias("variants"),
        F.count_if(F.col("is_canonical")).cast("bigint").alias("canonical_count"),
        F.min(canon).alias("c"))
    status = (F.when(F.col("canonical_count") == 1, "ok")
              .when(F.col("canonical_count") == 0, "missing").otherwise("duplicate"))
    return agg.select("metric_name", "variants", "canonical_count",
                      F.col("c.metric_id").alias("canonical_metric_id"),
                      F.col("c.metric_variant").alias("canonical_variant"),
                      F.col("c.owner_team").alias("canonical_owner"), status.alias("status"))


def canonical_metric(spark, data_dir: str) -> DataFrame:
    """Per metric name: its canonical definition and whether exactly one exists."""
    return canonical_metric_of(Inputs(spark, data_dir).raw("metric_registry"))


def formula_to_spark(text: str, as_of: dt.date) -> str:
    """Registry formula dialect to Spark SQL: quoted date units, current date."""
    text = re.sub(r"DATEDIFF\(\s*'(\w+)'\s*,", lambda m: f"DATEDIFF({m.group(1).upper()},",
                  text, flags=re.IGNORECASE)
    return re.sub(r"CURRENT_DATE\(\s*\)", f"DATE'{as_of.isoformat()}'", text,
                  flags=re.IGNORECASE)


@contextmanager
def lenient(spark: SparkSession) -> Iterator[None]:
    """Expressions analysed inside give null on division by zero instead of stopping the job."""
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def aggregates(rows: DataFrame, formulas: list[str]) -> DataFrame:
    """One row with the value of each formula text over all ``rows``, as ``_0``, ``_1``, ..."""
    with lenient(rows.sparkSession):
        return rows.agg(*[F.expr(text).cast("double").alias(f"_{k}") for k, text in enumerate(formulas)])


def formula_rows(inputs: Inputs) -> DataFrame:
    """Current orders (alias ``o``) left-joined to current shipments (alias ``s``)."""
    o = inputs.orders.alias("o")
    s = inputs.shipments.alias("s")
    return o.join(s, F.col("o.order_id") == F.col("s.order_id"), "left")


def metric_eval_of(inputs: Inputs, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Evaluate every registry formula as one aggregate over orders and shipments.

    Formulas are checked one by one against the joined schema (analysis only,
    nothing runs); all valid ones are then computed in a single aggregate,
    i.e. one pass over the data however many metrics are registered.
    """
    reg = inputs.registry.select("metric_id", "metric_name", "metric_sql").collect()
    rows = formula_rows(inputs)
    valid: list[tuple[str, str]] = []
    status: dict[str, str] = {}
    for r in reg:
        text = formula_to_spark(r["metric_sql"] or "", as_of)
        try:
            aggregates(rows, [text])
            valid.append((r["metric_id"], text))
            status[r["metric_id"]] = "ok"
        except (AnalysisException, ParseException):
            status[r["metric_id"]] = "invalid"
    spark = inputs.spark
    meta = spark.createDataFrame(
        [(r["metric_id"], r["metric_name"], status[r["metric_id"]]) for r in reg],
        "metric_id string, metric_name string, status string")
    if not valid:
        return meta.withColumn("value", F.lit(None).cast("double"))
    values = aggregates(rows, [text for _, text in valid])
    long = values.select(F.inline(F.array(*[
        F.struct(F.lit(metric).alias("metric_id"), F.col(f"_{k}").alias("value"))
        for k, (metric, _) in enumerate(valid)])))
    return meta.join(F.broadcast(long), "metric_id", "left").select(
        "metric_id", "metric_name", "status", "value")


def metric_eval(spark, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Value of every registered metric formula, or why it cannot be evaluated."""
    return metric_eval_of(Inputs(spark, data_dir), as_of)


def _mart_counterparts(marts: MartSet) -> DataFrame:
    def otif(df, kind):
        return df.agg(ratio(F.sum("otif_count"), F.sum("total_shipments")).alias("mart_value")) \
                 .withColumn("kind", F.lit(kind))

    lead = (marts.scored.filter((F.col("order_status") == "DELIVERED")
                                & F.col("delivery_date").isNotNull())
            .agg(F.avg("lead_time_days").alias("mart_value")).withColumn("kind", F.lit("lead")))
    fill = marts.fill_rate.agg(ratio(F.sum("total_qty_shipped"), F.sum("total_qty_ordered"))
                               .alias("mart_value")).withColumn("kind", F.lit("fill"))
    risk = marts.revenue_at_risk
    rev = risk.agg(F.sum("revenue_at_risk").cast("double").alias("mart_value")) \
              .withColumn("kind", F.lit("revenue"))
    cnt = risk.agg(F.sum("at_risk_orders").cast("double").alias("mart_value")) \
              .withColumn("kind", F.lit("orders"))
    parts = [otif(marts.erp_otif, "otif_erp"), otif(marts.logistics_otif, "otif_logistics"),
             otif(marts.supplier_otif, "otif_supplier"), lead, fill, rev, cnt]
    return reduce(DataFrame.unionByName, parts)


def definition_drift_of(marts: MartSet, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    ev = metric_eval_of(marts.inputs, as_of).filter(F.col("status") == "ok")
    reg = marts.inputs.registry.select("metric_id", F.lower("metric_sql").alias("_sql"))
    is_otif = F.col("_sql").contains("count_if")
    # Named metrics first: the orders-at-risk formula also counts on the promise date.
    kind = (F.when(F.col("metric_name") == "Lead Time", "lead")
             .when(F.col("metric_name") == "Fill Rate", "fill")
             .when(F.col("metric_name") == "Revenue At Risk", "revenue")
             .when(F.col("metric_name") == "Orders At Risk", "orders")
             .when(is_otif & F.col("_sql").contains("promised_delivery_date"), "otif_erp")
             .when(is_otif & F.col("_sql").contains("carrier_eta"), "otif_logistics")
             .when(is_otif & F.col("_sql").contains("supplier_commitment_date"), "otif_supplier"))
    ev = ev.join(reg, "metric_id").withColumn("kind", kind)
    out = ev.join(F.broadcast(_mart_counterparts(marts)), "kind", "inner")
    return out.select("metric_id", "metric_name", F.col("value").alias("registry_value"),
                      "mart_value", (F.col("value") - F.col("mart_value")).alias("drift"))


def definition_drift(spark, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Gap between each registered formula's value and what the marts report."""
    return definition_drift_of(MartSet.of(spark, data_dir, as_of), as_of)


# ---------------------------------------------------------------- integrity checks

def _resolve(inputs: Inputs, table: str | None, column: str | None):
    """(table name, column name) as stored, matched ignoring case; None if absent."""
    if table is None or column is None:
        return None
    names = {t.lower(): t for t in ENTITY_TABLES}
    t = names.get(table.lower())
    if t is None:
        return None
    cols = {c.lower(): c for c in inputs.raw(t).columns}
    c = cols.get(column.lower())
    return None if c is None else (t, c)


def key_checks_of(inputs: Inputs) -> DataFrame:
    spark = inputs.spark
    schema = ("entity_type_id string, source_table string, status string, row_count bigint, "
              "null_keys bigint, duplicate_keys bigint, duplicate_rows bigint, "
              "exact_repeats bigint")
    parts = []
    for e in inputs.raw("entity_types").select(
            "entity_type_id", "source_table", "primary_key_column").collect():
        found = _resolve(inputs, e["source_table"], e["primary_key_column"])
        if found is None:
            parts.append(spark.createDataFrame(
                [(e["entity_type_id"], e["source_table"], "invalid", None, None, None, None,
                  None)], schema))
            continue
        t, c = found
        df = inputs.raw(t)
        per_key = df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
        dup = per_key.agg(F.count_if(F.col("n") > 1).cast("bigint").alias("duplicate_keys"),
                          F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))),
                                     F.lit(0)).cast("bigint").alias("duplicate_rows"))
        base = df.agg(F.count(F.lit(1)).alias("row_count"),
                      F.count_if(F.col(c).isNull()).cast("bigint").alias("null_keys"))
        distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
        row = base.crossJoin(dup).crossJoin(distinct_rows)
        status = F.when((F.col("null_keys") == 0) & (F.col("duplicate_keys") == 0), "ok") \
                  .otherwise("failed")
        parts.append(row.select(
            F.lit(e["entity_type_id"]).alias("entity_type_id"),
            F.lit(e["source_table"]).alias("source_table"), status.alias("status"),
            "row_count", "null_keys", "duplicate_keys", "duplicate_rows",
            (F.col("row_count") - F.col("_distinct")).alias("exact_repeats")))
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts)


def key_checks(spark, data_dir: str) -> DataFrame:
    """Null and repeated primary keys of every entity's table."""
    return key_checks_of(Inputs(spark, data_dir))


def relationships(inputs: Inputs) -> list[tuple]:
    """Each relationship row with the (table, column) it means on both sides, None where there is none.

    An entity id may name several tables. The join column decides which is meant: the
    alphabetically first table that has it.
    """
    tables: dict[str, list[str]] = {}
    for e in inputs.raw("entity_types").select("entity_type_id", "source_table").distinct().collect():
        tables.setdefault(e["entity_type_id"], []).append(e["source_table"] or "")

    def side(entity: str, column: str) -> tuple[str, str] | None:
        found = [_resolve(inputs, t, column) for t in tables.get(entity, [])]
        return min((f for f in found if f), default=None)

    return [(r, side(r["from_entity_type_id"], r["join_column_from"]), side(r["to_entity_type_id"], r["join_column_to"]))
            for r in inputs.raw("relationship_types").collect()]


def ref_checks_of(inputs: Inputs) -> DataFrame:
    spark = inputs.spark
    schema = ("relationship_id string, status string, child_rows bigint, orphan_rows bigint, "
              "orphan_keys bigint")
    parts = []
    for r, src, dst in relationships(inputs):
        if src is None or dst is None:
            parts.append(spark.createDataFrame(
                [(r["relationship_id"], "invalid", None, None, None)], schema))
            continue
        child = inputs.raw(src[0]).select(F.col(src[1]).cast("string").alias("_v"))
        parent = inputs.raw(dst[0]).select(F.col(dst[1]).cast("string").alias("_v")).distinct()
        # Counted per value first, so a frequent value is one row of the join.
        lost = (child.filter(F.col("_v").isNotNull()).groupBy("_v").agg(F.count(F.lit(1)).alias("n"))
                .join(parent, "_v", "left_anti"))
        counts = lost.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_rows"),
                          F.count(F.lit(1)).alias("orphan_keys"))
        total = child.agg(F.count(F.lit(1)).alias("child_rows"))
        parts.append(total.crossJoin(counts).select(
            F.lit(r["relationship_id"]).alias("relationship_id"),
            F.when(F.col("orphan_rows") == 0, "ok").otherwise("failed").alias("status"),
            "child_rows", "orphan_rows", "orphan_keys"))
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts)


def ref_checks(spark, data_dir: str) -> DataFrame:
    """Child rows per relationship whose join value has no parent row."""
    return ref_checks_of(Inputs(spark, data_dir))


def _side(c: str) -> F.Column:
    return F.when(F.col(c) <= 1, "ONE").otherwise("MANY")


def cardinality_checks_of(inputs: Inputs) -> DataFrame:
    """Observed cardinality per relationship from per-value row counts.

    Both sides are counted per join value first, so the joined row count is
    ``sum(n_from * n_to)`` over shared values without materialising the join.
    """
    spark = inputs.spark
    schema = ("relationship_id string, declared string, observed string, max_from bigint, "
              "max_to bigint, joined_rows bigint, status string")
    parts = []
    for r, src, dst in relationships(inputs):
        if src is None or dst is None:
            parts.append(spark.createDataFrame(
                [(r["relationship_id"], r["cardinality"], None, None, None, None, "invalid")],
                schema))
            continue
        f = (inputs.raw(src[0]).select(F.col(src[1]).cast("string").alias("_v"))
             .filter(F.col("_v").isNotNull()).groupBy("_v").agg(F.count(F.lit(1)).alias("nf")))
        t = (inputs.raw(dst[0]).select(F.col(dst[1]).cast("string").alias("_v"))
             .filter(F.col("_v").isNotNull()).groupBy("_v").agg(F.count(F.lit(1)).alias("nt")))
        both = f.join(t, "_v").agg(
            F.coalesce(F.max("nf"), F.lit(0)).cast("bigint").alias("max_from"),
            F.coalesce(F.max("nt"), F.lit(0)).cast("bigint").alias("max_to"),
            F.coalesce(F.sum(F.col("nf") * F.col("nt")), F.lit(0)).cast("bigint")
             .alias("joined_rows"))
        observed = F.concat(_side("max_from"), F.lit("_TO_"), _side("max_to"))
        parts.append(both.select(
            F.lit(r["relationship_id"]).alias("relationship_id"),
            F.lit(r["cardinality"]).alias("declared"), observed.alias("observed"),
            "max_from", "max_to", "joined_rows",
            F.when(observed == F.lit(r["cardinality"]), "ok").otherwise("failed").alias("status")))
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts)


def cardinality_checks(spark, data_dir: str) -> DataFrame:
    """Declared against observed cardinality, with the join's row count."""
    return cardinality_checks_of(Inputs(spark, data_dir))


def join_coverage_of(inputs: Inputs) -> DataFrame:
    """What each table depends on, and the share of its rows that really connect all the way.

    The declared links are few, so the ways between tables are found first; per pair
    of tables, the rows are then followed along the shortest ways only.
    """
    links = {(*src, *dst) for r, src, dst in relationships(inputs)
             if r["cardinality"] == "MANY_TO_ONE" and src and dst and src[0] != dst[0]}

    def hops_to(target: str) -> dict[str, int]:
        """Fewest links from each table that leads to ``target``; cycles end by themselves."""
        found, hops = {target: 0}, 0
        while new := {src for src, _, dst, _ in links if found.get(dst) == hops and src not in found}:
            hops += 1
            found |= dict.fromkeys(new, hops)
        return found

    def connected(table: str, hops: dict[str, int]) -> DataFrame:
        """Rows of ``table`` from which a shortest way reaches a row of the target."""
        rows, reached = inputs.raw(table), F.lit(False)
        if hops[table] == 0:
            return rows
        ways = sorted(link for link in links if link[0] == table and hops.get(link[2]) == hops[table] - 1)
        for k, (_, column, other, key) in enumerate(ways):
            ends = connected(other, hops).select(F.col(key).cast("string").alias(f"_k{k}")).distinct()
            rows = rows.join(ends, F.col(column).cast("string") == F.col(f"_k{k}"), "left")
            reached = reached | F.col(f"_k{k}").isNotNull()
        return rows.filter(reached)

    parts = []
    for target in sorted({link[2] for link in links}):
        hops = hops_to(target)
        for table in sorted(hops.keys() - {target}):
            total = inputs.raw(table).agg(F.count(F.lit(1)).alias("row_count"))
            found = connected(table, hops).agg(F.count(F.lit(1)).alias("connected_rows"))
            parts.append(total.crossJoin(found).select(
                F.lit(table).alias("source_table"), F.lit(target).alias("depends_on"), F.lit(hops[table]).alias("hops"),
                "row_count", "connected_rows", pct("connected_rows", "row_count", 2).alias("connected_pct")))
    if not parts:
        return inputs.spark.createDataFrame([], "source_table string, depends_on string, hops int, row_count bigint, "
                                                "connected_rows bigint, connected_pct double")
    return reduce(DataFrame.unionByName, parts)


def join_coverage(spark, data_dir: str) -> DataFrame:
    """How many rows of each table connect to the tables that it depends on."""
    return join_coverage_of(Inputs(spark, data_dir))


# ---------------------------------------------------------------- catalogue

def table_counts_of(inputs: Inputs, marts: MartSet, layers=(), kinds=()) -> DataFrame:
    def count(df, layer, name, kind):
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
            F.lit(kind).alias("kind"), "row_count")

    parts = [count(inputs.raw(t), "Bronze", t, "table") for t in RAW_TABLES]
    parts += [count(inputs.raw(t), "Silver", t, "table") for t in METADATA_TABLES]
    parts += [count(marts.by_name(m), "Gold", m, "view") for m in MART_NAMES]
    out = reduce(DataFrame.unionByName, parts)
    for values, column in [(list(layers), "layer"), (list(kinds), "kind")]:
        if values:
            out = out.filter(F.col(column).isin(values))
    return out


def table_counts(spark, data_dir: str, layers=(), kinds=()) -> DataFrame:
    """Stored tables and built marts with layer, kind and row count."""
    marts = MartSet.of(spark, data_dir)
    return table_counts_of(marts.inputs, marts, layers, kinds)


def column_profile_of(inputs: Inputs) -> DataFrame:
    """Row, null and exact distinct counts per column.

    Each column is read alone and its equal values are counted before they are moved, so no
    row is repeated per column.
    """
    columns = [(t, f.name, f.dataType.simpleString(), k + 1)
               for t in INPUT_TABLES for k, f in enumerate(inputs.raw(t).schema)]
    values = reduce(DataFrame.unionByName, [
        inputs.raw(t).groupBy(F.col(c).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col("v").isNull().alias("missing"), "n")
        for t, c, _, _ in columns])
    counts = values.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("missing"), F.col("n"))).alias("null_count"),
        F.count_if(~F.col("missing")).alias("distinct_count"))
    catalogue = inputs.spark.createDataFrame(columns, "table_name string, column_name string, data_type string, ordinal int")
    # Columns of empty tables have no values, but a row.
    return catalogue.join(counts, ["table_name", "column_name"], "left").select(
        *catalogue.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in counts.columns[2:]])


def column_profile(spark, data_dir: str) -> DataFrame:
    """Every input column with type, position, null count and exact distinct count."""
    return column_profile_of(Inputs(spark, data_dir))


def approx_column_profile_of(inputs: Inputs) -> DataFrame:
    """Distinct counts from HyperLogLog sketches (standard error below 1 %).

    Each table is one pass with one small sketch per column, merged across
    partitions; no value set is ever materialised.
    """
    parts = []
    for table in INPUT_TABLES:
        df = inputs.raw(table)
        counts = df.agg(F.count(F.lit(1)).alias("row_count"), *[
            F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("null_count"),
                     F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), 14)), F.lit(0))
                     .alias("approx_distinct")).alias(c) for c in df.columns])
        parts.append(counts.select(F.lit(table).alias("table_name"), "row_count", F.inline(F.array(*df.columns))))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", "row_count", "null_count", "approx_distinct")


def approx_column_profile(spark, data_dir: str) -> DataFrame:
    """Approximate distinct counts per input column for tables too large for exact counts."""
    return approx_column_profile_of(Inputs(spark, data_dir))


def filter_options_of(marts) -> DataFrame:
    """The distinct names that ``marts`` offers per column, numbered over all tasks."""
    options = number_rows(marts.filter_values.select("column_name", F.coalesce("value", F.lit("Unknown")).alias("option"))
                          .distinct(), "column_name", "option")
    first = options.groupBy("column_name").agg(F.min("number").alias("_first"))
    return options.join(F.broadcast(first), "column_name").select(
        "column_name", "option", (F.col("number") - F.col("_first") + 1).cast("int").alias("position"))


def filter_options(spark, data_dir: str) -> DataFrame:
    """Sorted distinct choices of each dashboard filter."""
    return filter_options_of(MartSet.of(spark, data_dir))


# ---------------------------------------------------------------- search

SEARCH_TABLES = [("entity", "entity_types"), ("relationship", "relationship_types"),
                 ("metric", "metric_registry")]


def ontology_search_of(inputs: Inputs, q: str) -> DataFrame:
    """Literal, case-insensitive search of the metadata tables' string columns."""
    needle = F.lower(F.lit(q))
    parts = []
    for kind, table in SEARCH_TABLES:
        df = inputs.raw(table)
        strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        if q == "":
            hit = F.lit(True)
        else:
            hit = reduce(lambda a, b: a | b,
                         [F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
                          for c in strings])
        parts.append(df.filter(hit).select(F.lit(kind).alias("kind"),
                                           F.col(df.columns[0]).alias("id")))
    return reduce(DataFrame.unionByName, parts)


def ontology_search(spark, data_dir: str, q: str = "order") -> DataFrame:
    """Entities, relationships and metrics whose text contains ``q`` (literally)."""
    return ontology_search_of(Inputs(spark, data_dir), q)


def table_search_of(df: DataFrame, pattern: str) -> DataFrame:
    """Rows where any column, rendered as text, matches ``pattern`` ignoring case."""
    rx = f"(?i){pattern}"
    hit = reduce(lambda a, b: a | b,
                 [F.coalesce(F.col(c).cast("string").rlike(rx), F.lit(False)) for c in df.columns])
    return df.filter(hit)


def table_search(spark, data_dir: str, pattern: str = r"gmbh|k\.k\.",
                 out_dir: str | None = None) -> DataFrame:
    """Suppliers matching a pattern in any column; the matches are written as CSV."""
    from supplyscope.session import new_work_dir
    hits = table_search_of(Inputs(spark, data_dir).raw("suppliers"), pattern)
    target = out_dir or new_work_dir(spark, "table_search")
    hits.write.mode("errorifexists").options(header=True, ignoreLeadingWhiteSpace=False,
                                             ignoreTrailingWhiteSpace=False).csv(f"{target}/matches")
    return hits


# ---------------------------------------------------------------- registry filters and checks

def filter_metrics(registry: DataFrame, owners=(), units=(), status: str | None = None) -> DataFrame:
    """Registry rows of the chosen owner teams and units; ``status`` 'canonical'
    keeps canonical definitions only, 'variants' the others. Empty = all."""
    out = registry
    if owners:
        out = out.filter(F.col("owner_team").isin(list(owners)))
    if units:
        out = out.filter(F.col("unit").isin(list(units)))
    if status == "canonical":
        out = out.filter(F.col("is_canonical"))
    elif status == "variants":
        out = out.filter(~F.col("is_canonical"))
    return out


def registry_overview_of(registry: DataFrame, owners=(), units=()) -> DataFrame:
    """Metrics, canonical definitions and owner teams: of all kept rows, canonical ones, others."""
    canon = F.coalesce("is_canonical", F.lit(False))
    groups = {"All": F.lit(True), "Canonical Only": canon, "Variants Only": ~canon}
    sums = filter_metrics(registry, owners, units).agg(*[
        F.struct(F.lit(status).alias("status"), F.count_if(kept).alias("metrics"),
                 F.count_if(kept & canon).alias("canonical"),
                 F.countDistinct(F.when(kept, F.col("owner_team"))).alias("owner_teams")).alias(status)
        for status, kept in groups.items()])
    return sums.select(F.inline(F.array(*[F.col(f"`{status}`") for status in groups])))


def registry_overview(spark, data_dir: str, owners=(), units=()) -> DataFrame:
    """Size of the metric registry for chosen owner teams and units; empty means all."""
    return registry_overview_of(Inputs(spark, data_dir).raw("metric_registry"), owners, units)


def registry_checks_of(inputs: Inputs) -> DataFrame:
    """Per current registry row: source tables and columns that no input has.

    The comma lists are split into rows and matched (case ignored) against
    the column catalogue of the input tables, which is built from their
    schemas without reading data.
    """
    spark = inputs.spark
    catalog = spark.createDataFrame(
        [(t.lower(), c.lower()) for t in INPUT_TABLES for c in inputs.raw(t).columns],
        "t string, c string")
    reg = inputs.registry.select("metric_id", "source_tables", "source_columns")
    tables = reg.select("metric_id", F.explode(F.split("source_tables", ",")).alias("t")) \
                .select("metric_id", F.lower(F.trim("t")).alias("t"))
    cols = reg.select("metric_id", F.explode(F.split("source_columns", ",")).alias("c")) \
              .select("metric_id", F.lower(F.trim("c")).alias("c"))
    bad_t = tables.join(F.broadcast(catalog.select("t").distinct()), "t", "left_anti")
    offered = tables.join(F.broadcast(catalog), "t").select("metric_id", "c")
    bad_c = cols.join(offered, ["metric_id", "c"], "left_anti")
    missing_t = bad_t.groupBy("metric_id").agg(
        F.array_join(F.array_sort(F.collect_set("t")), ",").alias("missing_tables"))
    missing_c = bad_c.groupBy("metric_id").agg(
        F.array_join(F.array_sort(F.collect_set("c")), ",").alias("missing_columns"))
    out = reg.select("metric_id").join(missing_t, "metric_id", "left").join(missing_c, "metric_id", "left")
    ok = F.col("missing_tables").isNull() & F.col("missing_columns").isNull()
    return out.select("metric_id", "missing_tables", "missing_columns",
                      F.when(ok, "ok").otherwise("failed").alias("status"))


def registry_checks(spark, data_dir: str) -> DataFrame:
    """Registered metrics whose source tables or columns do not exist."""
    return registry_checks_of(Inputs(spark, data_dir))
