"""Near-duplicate documents by an exact Jaccard join over parity sketches.

Two documents link when the Jaccard similarity of their sets of word shingles
is at least ``num / den``. Equal sets are merged first. For the others:

1. **Sketch.** A sketch has a number of words. Each shingle picks one and flips the
   bits of its hash in it. A shingle that two sets don't share changes one word at most,
   so sketches never differ in more words than the sets differ in shingles.
2. **Join.** Similar sets have similar sizes, so sizes are split into bands. A
   link in a band allows at most ``d`` differing shingles, hence at most ``d``
   differing words: of more than ``d`` words at least one is equal in both. Documents
   meet on (band, position, word). A document whose partners may lie in the band
   below is entered there too.
3. **Verify.** A bucket never emits its pairs. The member that meets most others is the
   pivot and each member is compared with the pivot only, which yields the shingles
   in which the two differ. By the triangle inequality, links between members
   close to the pivot are decided by these differences alone, and members far
   from it can only link with others that aren't close either.
4. **Split.** These are few: documents that met by chance. Their sketches are
   compared within the bucket. Members far from the pivot are led by one of them that is
   similar, and every possible partner is entered with that leader, which then serves as
   pivot. Members closer to the pivot need no leader: links among them are decided already.

No link is lost and no bucket, document or candidate is capped. Links go to the
component search, which needs only enough of them to connect each group.

Sets of documents without words are empty and link with nothing. With fewer
words than a shingle has, the whole sequence is the one shingle. Null counts as
the empty text. Extra columns are ignored. Rows that repeat an id are documents of
their own. Rows without an id link like others; ``component_id`` is null if no row of
their group has one. Shingles and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyscope.llm.components import components
from supplyscope.llm.hashing import mix, prefix_sums, span_hashes
from supplyscope.session import new_work_dir

FAMILY_ROWS = 20_000
# Rows from which the middle of a bucket is taken; it decides the order of work, not the links.
MIDDLE_ROWS = 256
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
IN_WORD = np.ones(256, bool)
IN_WORD[[*b" \t\n\x0b\x0c\r"]] = False


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the word shingles of a text, A-Z folded."""
    raw = FOLD[np.frombuffer(text or b"", np.uint8)]
    edges = np.flatnonzero(np.diff(IN_WORD[raw], prepend=False, append=False))
    words = span_hashes(prefix_sums(raw), edges[::2], edges[1::2])
    n = len(words) - width + 1
    if n < 1:
        width, n = len(words), min(len(words), 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = mix(out + words[k:k + n] + np.uint64(k + 1))
    return np.unique(out)


class Sizes:
    """What a similarity of ``num / den`` means for set sizes and differences."""

    def __init__(self, num: int, den: int, growth: float = 1.25):
        self.num, self.den = num, den
        # Most differing shingles towards any partner, as a share of a set's size.
        reach = (den - num) / num
        # If a set is ``far`` from a pivot, its partners are ``apart`` from it: the pivot
        # distance of two partners differs by the reach at most.
        self.far, self.apart = 3 * reach, 2 * reach * num / den
        self.edges = [1]
        while self.edges[-1] < 1 << 40:
            self.edges.append(max(self.edges[-1] + 1, int(self.edges[-1] * growth)))

    def allowed(self, total):
        """Most differing shingles of two linked sets with ``total`` shingles together."""
        return total * (self.den - self.num) / (self.den + self.num)

    @lru_cache(maxsize=100_000)
    def bands(self, n: int) -> list[tuple[int, int]]:
        """(band, words of the sketch) of every band that a set of ``n`` enters."""
        least = -(-n * self.num // self.den)
        first, last = np.searchsorted(self.edges, [least, n], side="right") - 1
        most = [self.edges[k + 1] - 1 for k in range(first, last + 1)]
        words = [int(self.allowed(m + m * self.den // self.num)) + 1 for m in most]
        # One word: linked sets in this band are equal, and equal sets are merged.
        return [(first + k, w) for k, w in enumerate(words) if w > 1]


def sketch_keys(shingles: np.ndarray, bands: list[tuple[int, int]]) -> np.ndarray:
    """One key per band and word of the parity sketch.

    Words without a set bit are equal in many unrelated documents. The sketch has
    ``spare`` words more than needed, so linked sets agree in more than ``spare`` words,
    and a set with no more empty words than that also meets its partners elsewhere.
    """
    keys = [np.zeros(0, np.uint64)]
    for band, words in bands:
        spare = -(-words // 10)
        words += spare
        sketch = np.zeros(words, np.uint64)
        np.bitwise_xor.at(sketch, (shingles % np.uint64(words)).astype(np.int64), mix(shingles))
        place = np.uint64(band << 40) + np.arange(words, dtype=np.uint64)
        made = mix(mix(place + np.uint64(1)) ^ sketch)
        keys.append(made if (sketch == 0).sum() > spare else made[sketch != 0])
    return np.concatenate(keys)


def whole_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity sketch of at least four bits per shingle, a power of two long."""
    size = 1 << max(6, int(4 * len(shingles)).bit_length())
    bits = np.bincount((shingles % np.uint64(size)).astype(np.int64), minlength=size)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.uint64)


def folded(sketch: np.ndarray, words: int) -> np.ndarray:
    """The same set's sketch with fewer bits."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, words), axis=0)


def sketch_documents(docs: DataFrame, width: int, sizes: Sizes) -> DataFrame:
    """``doc_id``, ``code`` (hash of the text), ``n``, ``node`` (hash of the set) and ``keys`` of each document.

    Within a task, only the first of equal sets carries keys: copies would only
    meet in the same buckets again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            n, nodes, keys = [], [], []
            for text in batch.column("text").to_pylist():
                found = shingle_set(text, width)
                node = int(mix(found + np.uint64(3)).sum(dtype=np.uint64).astype(np.int64))
                new = node not in seen and len(found) > 0
                seen.add(node)
                n.append(len(found))
                nodes.append(node)
                keys.append(sketch_keys(found, sizes.bands(len(found))).view(np.int64)
                            if new else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("code"), pa.array(n, pa.int64()),
                 pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "code", "n", "node", "keys"])

    return (docs.select("doc_id", F.xxhash64("text").alias("code"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, "doc_id long, code long, n long, node long, keys array<long>"))


def differences(members: DataFrame, width: int, sizes: Sizes, keep_far: bool) -> DataFrame:
    """How each member's set differs from its pivot's.

    ``members`` has ``pivot``, ``node``, ``text``, the pivot's own row included.
    Rows stream past sorted by pivot, so only the pivot's set is held. Unless
    ``keep_far``, ``diff`` is null for members far from the pivot, and members that a
    far one could link with have a ``sketch``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot, base = None, None
        for batch in batches:
            out = []
            for p, node, text in zip(*(batch.column(c).to_pylist() for c in ("pivot", "node", "text"))):
                found = shingle_set(text, width)
                if p != pivot:
                    pivot, base = p, found
                diff = np.setxor1d(found, base, assume_unique=True)
                near = keep_far or len(diff) <= sizes.far * len(found)
                apart = not keep_far and len(diff) >= sizes.apart * len(found)
                out.append((p, node, len(found), len(base), len(diff),
                            diff.view(np.int64) if near else None,
                            whole_sketch(found).tobytes() if apart else None))
            if out:
                kinds = [pa.int64()] * 5 + [pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                    names=["pivot", "node", "n", "n_pivot", "d", "diff", "sketch"])

    ordered = (members.withColumn("later", F.col("node") != F.col("pivot"))
               .repartition("pivot").sortWithinPartitions("pivot", "later", "node"))
    return ordered.select("pivot", "node", "text").mapInArrow(
        run, "pivot long, node long, n long, n_pivot long, d long, diff array<long>, sketch binary")


def leaders(members: DataFrame, sizes: Sizes) -> DataFrame:
    """Split buckets (``key``, ``node``, ``n``, ``sketch``, ``far``) into families (``pivot``, ``node``).

    Any two linked sets of a bucket share a family if one of them is ``far``. Only the
    sketches of one bucket are held at a time.
    """
    def families(rows: list[tuple[int, int, bytes, bool]]) -> list[tuple[int, int]]:
        nodes, n = [r[0] for r in rows], np.array([r[1] for r in rows])
        words = min(len(r[2]) for r in rows) // 8
        sketches = np.stack([folded(np.frombuffer(r[2], np.uint64), words) for r in rows])
        # Most differing shingles between a set and any partner.
        reach = sizes.allowed(n + n * sizes.den / sizes.num)
        led, out = np.array([not r[3] for r in rows]), []
        # Copies of one text resemble it more than each other, so members near the middle lead first.
        bits = np.unpackbits(sketches[:MIDDLE_ROWS].view(np.uint8), axis=1)
        middle = np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).view(np.uint64)
        for k in np.argsort(np.bitwise_count(sketches ^ middle).sum(axis=1, dtype=np.int64), kind="stable"):
            if not led[k]:
                apart = np.bitwise_count(sketches ^ sketches[k]).sum(axis=1, dtype=np.int64)
                led |= apart <= reach
                family = np.flatnonzero(apart <= reach * (1 + sizes.den / sizes.num))
                out += [(nodes[k], nodes[m]) for m in family if len(family) > 1]
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: list[tuple[int, int, bytes, bool]]) -> pa.RecordBatch:
            pairs = families(rows)
            return pa.RecordBatch.from_arrays(
                [pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["pivot", "node"])

        key, rows = None, []
        for batch in batches:
            for k, *row in zip(*(batch.column(c).to_pylist() for c in ("key", "node", "n", "sketch", "far"))):
                if k != key and rows:
                    yield found(rows)
                    rows = []
                key = k
                rows.append(row)
        if rows:
            yield found(rows)

    return (members.select("key", "node", "n", "sketch", "far").repartition("key")
            .sortWithinPartitions("key", "node").mapInArrow(run, "pivot long, node long").distinct())


def family_links(near: DataFrame, sizes: Sizes) -> DataFrame:
    """Links among members near the same pivot, as far as the pivot doesn't connect them.

    Large families are cut into parts of about ``FAMILY_ROWS``; every pair of parts is
    one group, so all members meet and no group grows with the family.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        nodes, n = rows["node"].to_numpy(), rows["n"].to_numpy()
        count = rows["d"].to_numpy()
        tokens, codes = np.unique(np.concatenate([*rows["diff"], np.zeros(0, np.int64)]),
                                  return_inverse=True)
        ends = np.cumsum(count)
        group = np.where(rows["linked"], -1, np.arange(len(rows)))
        flags, out = np.zeros(len(tokens) + 1, np.int64), []
        for u in np.flatnonzero(~rows["linked"].to_numpy()):
            own = codes[ends[u] - count[u]:ends[u]]
            flags[own] = 1
            shared = np.concatenate([[0], np.cumsum(flags[codes])])
            flags[own] = 0
            apart = count + count[u] - 2 * (shared[ends] - shared[ends - count])
            hits = np.flatnonzero((apart <= sizes.allowed(n + n[u])) & (group != group[u]))
            for g, first in zip(*np.unique(group[hits], return_index=True)):
                out.append((nodes[u], nodes[hits[first]]))
                group[group == g] = group[u]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    parts = near.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / FAMILY_ROWS).alias("parts"),
                                      F.min("linked").alias("_all"))
    mine, other = F.pmod(F.xxhash64("node"), "parts"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (near.join(parts.filter("not _all"), "pivot")
            .withColumn("mine", mine).withColumn("other", other)
            .withColumn("low", F.least("mine", "other")).withColumn("high", F.greatest("mine", "other"))
            .select("pivot", "low", "high", "node", "n", "d", "diff", "linked")
            .groupBy("pivot", "low", "high").applyInPandas(run, "a long, b long"))


def near_groups(docs: DataFrame, width: int = 5, num: int = 8, den: int = 10,
                path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable by links)."""
    spark, sizes = docs.sparkSession, Sizes(num, den)
    path = path or new_work_dir(spark, "near_duplicates")

    def stored(table: DataFrame, name: str) -> DataFrame:
        # Later steps read the written table, so the shuffles behind it can go at once
        # instead of filling the executors' disks until the driver collects garbage.
        before = spark.conf.get(SHUFFLE_CLEANUP, None)
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            table.write.parquet(f"{path}/{name}")
        finally:
            spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)
        return spark.read.schema(table.schema).parquet(f"{path}/{name}")

    sketches = stored(sketch_documents(docs, width, sizes), "sketches")
    sets = (sketches.filter("n > 0").groupBy("node")
            .agg(F.min("doc_id").alias("doc_id"), F.max("n").alias("n"),
                 F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "code")).alias("first")))

    key = Window.partitionBy("key")
    met = stored(sketches.select("node", F.explode("keys").alias("key"))
                 .withColumn("first", F.min("node").over(key)).withColumn("last", F.max("node").over(key))
                 .withColumn("met", F.count(F.lit(1)).over(key)).filter("last > first").select("node", "key", "met"),
                 "met")
    # A set that meets many others is the likeliest original of its copies.
    central = met.groupBy("node").agg(F.sum("met").alias("meetings"))
    buckets = stored(met.join(central, "node")
                     .withColumn("pivot", F.max(F.struct("meetings", "node")).over(key)["node"])
                     .select("node", "key", "pivot"), "buckets")
    # The text is part of the key, as ids may repeat or be missing.
    wanted = (buckets.select("node").distinct().join(sets, "node")
              .select("node", F.col("first.doc_id").alias("id"), F.col("first.code").alias("code")))
    texts = stored(docs.select("doc_id", F.xxhash64("text").alias("code"), F.col("text").cast("binary").alias("text"))
                   .join(wanted.withColumnRenamed("code", "wanted"),
                         F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("code") == F.col("wanted")))
                   .select("node", "text"), "texts")

    def compared(pairs: DataFrame, name: str, keep_far: bool) -> DataFrame:
        found = stored(differences(pairs.distinct().join(texts, "node"), width, sizes, keep_far), name)
        return found.withColumn("linked", F.col("d") <= sizes.allowed(F.col("n") + F.col("n_pivot")))

    near = compared(buckets.select("pivot", "node"), "near", keep_far=False)
    # A member far from the pivot links only with members that aren't close to it.
    left = (buckets.join(near.select("pivot", "node", "n", "sketch", F.col("diff").isNull().alias("far")),
                         ["pivot", "node"])
            .withColumn("open", F.max("far").over(key)).filter("open and sketch is not null"))
    far = compared(leaders(left, sizes), "far", keep_far=True)
    links = None
    for found in (near, far):
        star = found.filter("linked and node != pivot").select(F.col("pivot").alias("a"),
                                                               F.col("node").alias("b"))
        new = star.unionByName(family_links(found.filter("diff is not null"), sizes))
        links = new if links is None else links.unionByName(new)
    groups = components(links)
    labelled = (sets.join(groups, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    joined = labelled.join(labelled.groupBy("component").agg(F.min("doc_id").alias("component_id")),
                           "component").select("node", "component_id")
    out = sketches.select("doc_id", F.col("n").alias("n_shingles"), "node")
    return (out.join(joined, "node", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to nine tenths."""
    return near_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), width=3, num=9, den=10)
