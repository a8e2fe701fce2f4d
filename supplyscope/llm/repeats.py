"""Remove passages that occur elsewhere, found by sorting suffixes.

A byte is removed when some string of ``length`` bytes that covers it starts at
another place too, in any document. All decisions refer to the input.

Sorting every suffix would multiply the data. It is enough to sort the suffixes
at anchors: of every ``window`` successive places, the one with the smallest hash
of the next few bytes. Equal strings have their anchor at the same offset, so each
possible start belongs to one anchor, and equal starts meet at equal suffixes.

1. Each document lists its anchors with hashes of the stretch that all strings of
   the anchor share, and of the whole context (all starts and their strings).
2. Anchors whose shared stretch occurs once can't repeat; they go no further.
   Equal contexts are counted, and one of them stands for all.
3. The remaining suffixes are sorted within each task, front-coded, exchanged and
   merged by a loser tree that never compares known prefixes again. Suffixes that
   agree on the shared stretch come out next to each other; among them the starts
   are found whose whole string occurs in more than one context.
   A stretch shared by more than ``BATCH_BYTES`` of contexts, such as a common footer,
   isn't sorted: hashes of its strings are counted, so no task holds all its contexts.
4. Documents drop the bytes that the repeated strings cover.

Null counts as the empty text. Texts shorter than ``length`` keep everything.
Repeated rows repeat each other, whether their ids differ, are equal or missing. Extra
columns are ignored. Strings count as equal when their 64-bit hashes are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyscope.llm.hashing import prefix_sums, span_hashes
from supplyscope.llm.suffix_runs import merge_runs, pack_run
from supplyscope.session import new_work_dir

GRAM = 16
RUN_BYTES = 64 << 20
BATCH_BYTES = 4 << 20
PIECE = 1_000


def anchors(text: bytes, length: int, window: int) -> tuple[np.ndarray, ...]:
    """First start, number of starts, offset of the anchor from the first start, and
    hashes of the shared stretch and of the context, for each anchor of a text."""
    raw, n = np.frombuffer(text, np.uint8), len(text)
    if n < length:
        return tuple(np.zeros(0, t) for t in (int, int, int, np.uint64, np.uint64))
    sums, at = prefix_sums(raw), np.arange(n - GRAM + 1)
    # Hash above, place below: the minimum tells both, the leftmost of equals wins.
    least = (span_hashes(sums, at, at + GRAM) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    step = 1
    while step < window:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    place = (least[:n - length + 1] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    starts = np.diff(first, append=len(place))
    place = place[first]
    return (first, starts, place - first, span_hashes(sums, place, place + length - window + 1),
            span_hashes(sums, first, first + starts + length - 1))


def repeated_starts(contexts: list[tuple[bytes, int]], length: int) -> list[tuple]:
    """(name, first, last) of start runs whose strings occur in several contexts.

    ``contexts`` has (bytes, name).
    """
    raw = np.frombuffer(b"".join(c[0] for c in contexts), np.uint8)
    sizes = np.array([len(c[0]) for c in contexts])
    begin, starts = np.cumsum(sizes) - sizes, sizes - length + 1
    owner = np.repeat(np.arange(len(contexts)), starts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts)
    at = begin[owner] + offset
    _, which, times = np.unique(span_hashes(prefix_sums(raw), at, at + length),
                                return_inverse=True, return_counts=True)
    again = times[which] > 1
    edge = np.flatnonzero(again & ~(np.roll(again, 1) & (offset > 0)))
    last = np.flatnonzero(again & ~(np.roll(again, -1) & (np.roll(offset, -1) > 0)))
    return [(contexts[owner[a]][1], int(offset[a]), int(offset[b])) for a, b in zip(edge, last)]


def packed(docs: DataFrame) -> DataFrame:
    """``key`` and ``row`` of ``docs``, dealt by ``key``; a row has ``doc_id`` and the compressed text.

    Texts are needed twice. Both uses take the same columns and rows (a key that may be null
    would be filtered by one of them), so Spark moves the texts once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            small = pa.array([pack.compress(t or b"") for t in batch.column("text").to_pylist()], pa.binary())
            rows = pa.StructArray.from_arrays([batch.column("doc_id"), small], names=["doc_id", "packed"])
            yield pa.RecordBatch.from_arrays([batch.column("key"), rows], names=["key", "row"])

    return (docs.select("key", F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, "key long not null, row struct<doc_id: long, packed: binary>").repartition("key"))


def counted_starts(docs: DataFrame, length: int, path: str) -> DataFrame:
    """``context``, ``from``, ``to`` like ``repeated_starts``, by counting hashes of single strings.

    ``docs`` has rows of ``packed`` and their ``wanted`` anchors.
    """
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in batch.select(["row", "wanted"]).to_pylist():
                sums = prefix_sums(np.frombuffer(unpack.decompress(row["row"]["packed"]), np.uint8))
                for k in range(0, len(row["wanted"]), PIECE):
                    some = row["wanted"][k:k + PIECE]
                    starts = np.array([a["starts"] for a in some])
                    at = np.arange(starts.sum()) - np.repeat(np.cumsum(starts) - starts, starts)
                    first = np.repeat([a["first"] for a in some], starts) + at
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(np.array([a["context"] for a in some], np.int64), starts)),
                         pa.array(at, pa.int64()),
                         pa.array(span_hashes(sums, first, first + length).view(np.int64))],
                        names=["context", "at", "string"])

    made = docs.mapInArrow(strings, "context long, at long, string long")
    made.write.parquet(path)
    made = docs.sparkSession.read.schema(made.schema).parquet(path)
    again = made.groupBy("string").count().filter("count > 1")
    # Successive places have the same distance from their rank.
    rank = F.row_number().over(Window.partitionBy("context").orderBy("at"))
    return (made.join(again, "string", "left_semi").withColumn("run", F.col("at") - rank)
            .groupBy("context", "run").agg(F.min("at").alias("from"), F.max("at").alias("to")).drop("run"))


def repeated_strings(docs: DataFrame, texts: DataFrame, length: int, path: str) -> DataFrame:
    """``key``, ``first``, ``last``: runs of places where a repeated string starts.

    ``docs`` has ``key`` and ``text``, and ``texts`` is what ``packed`` makes of them.
    ``key`` must not be null, and rows that share one must have the same text.
    """
    spark = docs.sparkSession
    # The largest power of two that leaves a shared stretch of a third of the length.
    window = 1 << (length * 2 // 3).bit_length() - 1
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                first, starts, offset, shared, context = anchors(text or b"", length, window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), doc), pa.int64()), pa.array(first, pa.int32()),
                     pa.array(starts, pa.int32()), pa.array(offset, pa.int32()),
                     pa.array(shared.view(np.int64)), pa.array(context.view(np.int64))],
                    names=["key", "first", "starts", "offset", "shared", "context"])

    by_shared, same = Window.partitionBy("shared"), Window.partitionBy("shared", "context")
    found = (docs.select("key", F.col("text").cast("binary").alias("text"))
             .mapInArrow(find, "key long, first int, starts int, offset int, shared long, context long")
             .withColumn("copies", F.count(F.lit(1)).over(same))
             .withColumn("turn", F.row_number().over(same.orderBy("key", "first")))
             .withColumn("mixed", F.min("context").over(by_shared) != F.max("context").over(by_shared))
             .withColumn("common", F.sum(F.when(F.col("turn") == 1, F.col("starts") + length - 1))
                         .over(by_shared) > BATCH_BYTES)
             .filter("copies > 1 or mixed"))
    found.write.parquet(f"{path}/anchors")
    found = spark.read.schema(found.schema).parquet(f"{path}/anchors")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, held, size = zstandard.ZstdDecompressor(), defaultdict(list), 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(held, pa.int32()), pa.array([pack_run(e) for e in held.values()], pa.binary())],
                names=["part", "run"])

        for batch in batches:
            for row in batch.to_pylist():
                text = unpack.decompress(row["row"]["packed"])
                for a in row["wanted"]:
                    at, end = a["first"] + a["offset"], a["first"] + a["starts"] + length - 1
                    held[a["shared"] % tasks].append((text[at:end], text[a["first"]:at], a["context"]))
                    size += end - a["first"]
                if size > RUN_BYTES:
                    yield flush()
                    held, size = defaultdict(list), 0
        if held:
            yield flush()

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        out, group, batch, size = [], [], [], 0
        for shared, suffix, before, name in merge_runs(list(rows["run"])):
            if shared < length - window + 1:  # another shared stretch begins
                if len(group) > 1:
                    batch += group
                if size > BATCH_BYTES:
                    out += repeated_starts(batch, length) if batch else []
                    batch, size = [], 0
                group = []
            group.append((before + suffix, name))
            size += len(before) + len(suffix)
        batch += group if len(group) > 1 else []
        out += repeated_starts(batch, length) if batch else []
        return pd.DataFrame(out, columns=["context", "from", "to"]).astype("int64")

    def with_wanted(rows: DataFrame) -> DataFrame:
        # Rows with the same id and text have one key; one of them is enough here.
        return texts.dropDuplicates(["key"]).join(rows.groupBy("key").agg(
            F.collect_list(F.struct("first", "starts", "offset", "shared", "context")).alias("wanted")), "key")

    wanted = found.filter("mixed and turn = 1")
    compared = (with_wanted(wanted.filter("not common")).mapInArrow(runs, "part int, run binary")
                .groupBy("part").applyInPandas(merge, "context long, `from` long, `to` long"))
    common = wanted.filter("common")
    if not common.isEmpty():
        compared = compared.unionByName(counted_starts(with_wanted(common), length, f"{path}/strings"))
    single = (found.filter("copies = 1").join(compared, "context")
              .select("key", (F.col("first") + F.col("from")).cast("int").alias("first"),
                      (F.col("first") + F.col("to")).cast("int").alias("last")))
    return (found.filter("copies > 1")
            .select("key", "first", (F.col("first") + F.col("starts") - 1).alias("last"))
            .unionByName(single))


def remove_repeats(docs: DataFrame, length: int = 400, path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept`` (remaining bytes)."""
    path = path or new_work_dir(docs.sparkSession, "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            out = []
            for row, starts in zip(batch.column("row").to_pylist(), batch.column("starts").to_pylist()):
                text = unpack.decompress(row["packed"])
                kept, at, spans = [], 0, 0
                end = -1
                for first, last in sorted((s["first"], s["last"]) for s in starts or []):
                    if first > end:
                        spans += 1
                        kept.append(text[at:first])
                    at = end = max(end, last + length)
                rest = b"".join([*kept, text[at:]])
                out.append((row["doc_id"], len(text), len(text) - len(rest), spans, rest))
            if out:
                kinds = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    texts = packed(docs)
    starts = (repeated_strings(docs, texts, length, path).groupBy("key")
              .agg(F.collect_set(F.struct("first", "last")).alias("starts")))
    return (texts.join(starts, "key", "left")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur elsewhere."""
    return (remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans",
                    F.sha2("kept", 256).alias("kept_sha256")))
