"""Exact deduplication with disk-backed streaming state.

Documents arrive as small fingerprint rows: SHA-256 of the text without white
space, id, length and the file that holds the text. A streaming aggregate keeps,
per digest and without expiry, how many documents had it and which of them
stays. Its state lives in RocksDB on the executors' disks and is saved to the
shared checkpoint folder, so it may exceed memory and survives lost executors.

A digest seen twice is only a hit. The full texts of all hits are then compared
with the text of the document that stays; texts that differ in spite of equal
digests are grouped by their text instead.

Of equal texts one with an id stays before one without, then the one with the most
code points in its original form, then the smallest id. Null counts as the empty
text, so all null, empty and blank texts are equal. Repeated rows count each time, and
only one of them stays. Rows without an id are grouped like others; ``keep_id`` is
null if no row of the group has one. Extra columns are ignored. An empty table gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.session import new_work_dir

STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Else every partition of the state reserves some megabytes, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def bare_text() -> Column:
    """The text without white space."""
    return F.translate(F.coalesce("text", F.lit("")), " \t\n\x0b\x0c\r", "")


def best(rank: str = "rank") -> list[Column]:
    """Group size and the document that stays."""
    return [F.count(F.lit(1)).alias("group_size"), F.max(rank).alias(rank)]


def update_groups(spark: SparkSession, arrivals: str, path: str) -> DataFrame:
    """Fold newly arrived fingerprint files into the state and return all groups."""
    def publish(groups: DataFrame, batch: int) -> None:
        # A replayed batch writes its folder again.
        groups.write.mode("overwrite").parquet(f"{path}/groups/batch={batch}")

    before = {name: spark.conf.get(name, None) for name in STATE}
    schema = spark.read.parquet(arrivals).schema
    for name, value in STATE.items():
        spark.conf.set(name, value)
    try:
        (spark.readStream.schema(schema).parquet(arrivals).groupBy("digest").agg(*best())
         .writeStream.outputMode("update").option("checkpointLocation", f"{path}/state")
         .trigger(availableNow=True).foreachBatch(publish).start().awaitTermination())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    groups = f"digest binary, group_size long, rank {schema['rank'].dataType.simpleString()}, batch long"
    return (spark.read.schema(groups).parquet(f"{path}/groups").groupBy("digest")
            .agg(F.max_by(F.struct("group_size", "rank"), "batch").alias("g"))
            .select("digest", "g.group_size", "g.rank"))


def exact_groups(docs: DataFrame, path: str | None = None, row: str | None = None) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` per row of ``docs``.

    ``row`` optionally names a column of whole numbers that tell rows apart, which is
    then returned as ``row``.

    ``path`` holds state and arrivals; a later run with the same path adds its
    rows to the earlier ones.
    """
    spark = docs.sparkSession
    path = path or new_work_dir(spark, "exact_dedup")
    texts = (docs.select("doc_id", "text", *([F.col(row).alias("row")] if row else []))
             .withColumn("bare", bare_text()).withColumn("digest", F.unhex(F.sha2("bare", 256))))
    # Random numbers are drawn once, as later steps read them from the arrivals.
    numbered = texts if row else texts.withColumn("row", F.xxhash64(F.uuid()))
    rank = F.struct(F.col("doc_id").isNotNull().alias("has_id"),
                    F.length(F.coalesce("text", F.lit(""))).alias("length"),
                    (-F.col("doc_id")).alias("minus_id"), "row", F.input_file_name().alias("file"))
    prints = numbered.select("doc_id", "digest", rank.alias("rank"))
    prints.write.mode("append").parquet(f"{path}/arrivals")
    groups = update_groups(spark, f"{path}/arrivals", path)
    members = (spark.read.schema(prints.schema).parquet(f"{path}/arrivals")
               .select("doc_id", "digest", F.col("rank.length").alias("length"), "rank.row")
               .join(groups, "digest")
               .withColumn("keep_id", -F.col("rank.minus_id"))
               .withColumn("keep_row", F.col("rank.row")).drop("rank"))
    hits = members.filter("group_size > 1").select("doc_id", "digest", "keep_id").distinct()
    hit_texts = (texts.select(F.col("doc_id").alias("_id"), "bare", F.col("digest").alias("_digest"))
                 .join(hits, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_digest") == F.col("digest")))
                 .drop("_id", "_digest"))
    full = hit_texts.filter("doc_id <=> keep_id").select("digest", F.col("bare").alias("kept_text"))
    strays = (hit_texts.join(full.dropDuplicates(["digest"]), "digest")
              .filter("bare != kept_text").select("digest", "doc_id", "bare").checkpoint())
    if not strays.isEmpty():
        members = regroup(members, strays)
    return members.select("doc_id", "keep_id", "group_size",
                          (F.col("row") == F.col("keep_row")).alias("kept"),
                          F.lower(F.hex("digest")).alias("text_sha256"), *(["row"] if row else []))


def regroup(members: DataFrame, strays: DataFrame) -> DataFrame:
    """Groups by digest and text where texts with equal digests differ."""
    same = ["digest", F.coalesce("bare", F.lit("")).alias("bare")]
    row = F.col("row") if "row" in members.columns else F.lit(None).cast("long")
    other = strays.dropDuplicates(["digest", "doc_id"]).select(
        F.col("digest").alias("_digest"), F.col("doc_id").alias("_id"), "bare")
    parted = members.join(other, (F.col("digest") == F.col("_digest"))
                          & F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_digest", "_id")
    by_text = (parted.withColumn("rank", F.struct(F.col("doc_id").isNotNull().alias("has_id"), "length",
                                                  (-F.col("doc_id")).alias("minus_id"), row.alias("row")))
               .groupBy(*same).agg(*best()))
    return (parted.drop("keep_id", "keep_row", "group_size").withColumn("bare", same[1])
            .join(by_text, ["digest", "bare"])
            .withColumn("keep_id", -F.col("rank.minus_id"))
            .withColumn("keep_row", F.col("rank.row")).drop("rank"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, for every document."""
    return exact_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
