"""Mix sources to target weights with Efraimidis-Spirakis sampling.

Every document draws an exponential key divided by its quality weight. Taking
documents in ascending key order is weighted sampling without replacement, and
because the key depends only on the document id and the seed, a rerun takes
the same documents. A source whose target exceeds its size is taken whole as
often as it fits (complete epochs) before the rest is selected by key.

Running totals inside a source never need the source in one task: keys are cut
into ranges of about ``ROWS_PER_RANGE`` documents, range totals are summed
first, and each range then adds the total of the ranges before it. Weights say how
keys are spread, so ranges stay even however much documents differ in quality.

Defined cases: a null text has size 0; null, negative or non-finite quality
weights count as 0 and are taken last; null sources form one source, ordered
last; an empty table gives an empty result. Repeated rows are documents of their
own; rows without an id draw their key from the text. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyscope.llm.quality import is_held_out, learn_quality, score_documents

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_RANGE = 2_000
# Weights are counted in classes, so many to a doubling.
CLASSES = 4


def source_targets(sizes: DataFrame, cycle: tuple[float, ...], total_share: float,
                   max_epochs: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources in
    code point order, null last, weigh ``cycle`` repeating and share
    ``total_share`` of all words. No target exceeds ``max_epochs`` times its
    source; the excess goes to the others by weight. The shared level is found
    in one pass: sources are ordered by the level at which they are full, and a
    source stays at its limit exactly if the level needed by the rest is higher.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy(F.col("source").isNull(), "source")
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    ranked = (sizes
              .withColumn("weight", F.element_at(weights, (F.row_number().over(order) - 1)
                                                 % len(cycle) + 1))
              .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("full_at", F.col("limit") / F.col("weight")))
    by_level = Window.orderBy("full_at", F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * total_share
              - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
    # The first source that the level doesn't fill fixes the level of all after it.
    return (ranked.withColumn("level", level)
            .withColumn("place", F.row_number().over(by_level))
            .withColumn("level", F.min(F.when(F.col("level") < F.col("full_at"),
                                              F.struct("place", "level"))).over(everything)["level"])
            .select("source", "source_size",
                    F.least(F.col("limit"),
                            F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
                    .alias("target")))


def weight_class(weight: Column) -> Column:
    return F.floor(CLASSES * F.log2(weight))


def key_range(key: Column, classes: Column) -> Column:
    """Number of the range that a key falls into, from the keys expected to be smaller.

    ``classes`` holds the documents (``n``) of a source per ``class`` of weights. A
    document of weight w has a key below k with probability ``1 - exp(-k * w)``.
    """
    middle = lambda c: F.pow(F.lit(2.0), (c["class"] + 0.5) / CLASSES)
    ahead = F.aggregate(classes, F.lit(0.0), lambda s, c: s - c["n"] * F.expm1(-key * middle(c)))
    return F.floor(ahead / ROWS_PER_RANGE)


def mix_sources(docs: DataFrame, cycle: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5,
                max_epochs: float = 2, quality: str | None = None, seed: int = 17,
                row: str | None = None) -> DataFrame:
    """Words taken from each document so that sources meet their targets.

    ``docs`` needs ``doc_id``, ``text``, ``source``; ``quality`` optionally
    names a column of weights (default: all 1), ``row`` one to return as well. Returns ``doc_id``, ``source``,
    ``size``, ``source_size``, ``target`` and ``taken``. ``taken`` counts
    repeats: whole epochs of the document plus, in the fractional epoch, its
    size, 0, or for the one document on the boundary the words up to the target.
    """
    weight = F.lit(1.0) if quality is None else F.coalesce(F.col(quality).cast("double"), F.lit(0.0))
    extra = [row] if row else []
    # Sizes are read three times below and are small: count the words once.
    sized = docs.select(
        "doc_id", "source", *extra,
        F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), "text"))
        .otherwise(F.xxhash64(F.lit(seed), "doc_id")).alias("_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.when((weight > 0) & (weight < float("inf")), weight).otherwise(1e-12).alias("_w")).checkpoint()
    # Uniform in (0, 1) from the id alone.
    u = ((F.col("_hash").bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52))
    keyed = sized.withColumn("_key", -F.log(u) / F.col("_w"))
    # Sorted, as the same key must fall into the same range each time that it is computed.
    stats = (keyed.groupBy("source", weight_class(F.col("_w")).alias("class"))
             .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).groupBy("source")
             .agg(F.sum("size").alias("source_size"),
                  F.array_sort(F.collect_list(F.struct("class", "n"))).alias("_classes")))
    targets = (source_targets(stats.select("source", "source_size"), cycle, total_share, max_epochs)
               .join(stats.select(F.col("source").alias("_s"), "_classes"),
                     F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
               .withColumnRenamed("source", "_source"))
    ranged = (keyed.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("_range", key_range(F.col("_key"), F.col("_classes"))).drop("_classes"))
    ahead = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
              .select(F.col("source").alias("_s"), F.col("_range").alias("_r"),
                      F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_start")))
    within = (Window.partitionBy("source", "_range").orderBy("_key", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    epochs = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    part = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    return (ranged.withColumn("_inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(starts, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
            .select("doc_id", "source", *extra, "size", "source_size", "target",
                    (epochs * F.col("size")
                     + F.greatest(F.lit(0), F.least(F.col("size"),
                                                    part - F.col("_start") - F.col("_inside"))))
                    .cast("long").alias("taken")))


def with_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with the ``score`` of a quality model learned from all labelled documents of a folder."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out())
    return score_documents(docs, learn_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), labels))


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the training mix takes, better documents first."""
    docs = with_quality(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir)
    return mix_sources(docs, quality="score").select("doc_id", "size", "source_size", "target", "taken")
