"""Token id files with byte planes.

Ids are small numbers in wide fields, so their high bytes hardly vary. A file
therefore cuts the id stream of its documents into blocks of ``BLOCK_IDS`` ids
and stores each block transposed: all lowest bytes, then all second bytes and
so on, each plane compressed with zstandard. Planes of zeros shrink to a few
bytes.

Layout of a written folder (Parquet, so any storage Spark can write works and a
lost task leaves no partial file):

* ``blocks``: ``shard``, ``block``, ``planes`` (array of compressed planes) and
  the directory of the documents in the block: ``doc_ids``, ``doc_ends``
  (position after each document's last id inside the block) and ``begun`` (where in
  the shard the block's first document starts, maybe in an earlier block).
* ``index``: ``doc_id``, ``shard``, ``start`` (ids before the document in its
  shard), ``n_tokens``.

Shards hold ascending, disjoint ranges of ``doc_id``. A document may run over
several blocks. Null and empty texts consist of the end id alone; an empty
table gives empty folders. Shard and start tell documents apart, so rows that repeat an
id each have their own entry. Rows without an id come first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyscope.llm.byte_bpe import default_vocabulary, encoder
from supplyscope.session import new_work_dir

BLOCK_IDS = 1 << 17
BLOCKS = "shard int, block long, begun long, planes array<binary>, doc_ids array<long>, doc_ends array<int>"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The four byte planes of unsigned 32-bit ids, each compressed."""
    rows = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    pack = zstandard.ZstdCompressor(level=1)
    return [pack.compress(np.ascontiguousarray(rows[:, k]).tobytes()) for k in range(4)]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids of a block."""
    unpack = zstandard.ZstdDecompressor()
    parts = [np.frombuffer(unpack.decompress(p), np.uint8) for p in planes]
    return np.ascontiguousarray(np.stack(parts, axis=1)).view("<u4").reshape(-1)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Write the ids of all documents, in ascending ``doc_id`` order, below ``path``."""
    from pyspark import TaskContext

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, end = encoder(vocabulary), np.array([end_id], "<u4").tobytes()
        shard = TaskContext.get().partitionId()
        block, held, names, ends, begun, start = 0, bytearray(), [], [], 0, 0

        def full(size: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [{"shard": shard, "block": block, "begun": begun, "doc_ids": names, "doc_ends": ends,
                  "planes": to_planes(np.frombuffer(bytes(held[:4 * size]), "<u4"))}], layout)

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(),
                                 batch.column("text").to_pylist()):
                start = block * BLOCK_IDS + len(held) // 4
                held += bpe.encode(text) + end
                names.append(doc)
                while len(held) > 4 * BLOCK_IDS:
                    ends.append(BLOCK_IDS)
                    yield full(BLOCK_IDS)
                    del held[:4 * BLOCK_IDS]
                    block, names, ends, begun = block + 1, [doc], [], start
                ends.append(len(held) // 4)
        if names:
            yield full(len(held) // 4)

    layout = pa.schema([("shard", pa.int32()), ("block", pa.int64()), ("begun", pa.int64()),
                        ("planes", pa.list_(pa.binary())), ("doc_ids", pa.list_(pa.int64())),
                        ("doc_ends", pa.list_(pa.int32()))])
    spark = docs.sparkSession
    # The hash orders and spreads rows that share an id.
    order = ["doc_id", "code"]
    (docs.select("doc_id", "text", F.xxhash64("text").alias("code"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(run, BLOCKS).write.parquet(f"{path}/blocks"))
    parts = (spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
             .select("shard", "block", "begun", F.posexplode(F.arrays_zip("doc_ids", "doc_ends")),
                     F.col("doc_ends").alias("all"))
             .select("shard", F.col("col.doc_ids").alias("doc_id"),
                     F.when(F.col("pos") == 0, F.col("begun"))
                     .otherwise(F.col("block") * BLOCK_IDS + F.get("all", F.col("pos") - 1)).alias("start"),
                     (F.col("block") * BLOCK_IDS + F.col("col.doc_ends")).alias("to")))
    (parts.groupBy("shard", "start").agg(F.max("doc_id").alias("doc_id"), F.max("to").alias("_to"))
     .select("doc_id", "shard", "start", (F.col("_to") - F.col("start")).alias("n_tokens"))
     .write.parquet(f"{path}/index"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    Blocks are read independently. A document inside one block is finished
    there; only the pieces of documents that cross a block boundary meet in a
    shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, at, out = from_planes(row["planes"]), 0, []
                last = len(row["doc_ends"]) - 1
                for k, to in enumerate(row["doc_ends"]):
                    part = ids[at:to].tobytes()
                    split = k == 0 and row["block"] > 0 or k == last and to == BLOCK_IDS
                    out.append((row["shard"], row["block"] * BLOCK_IDS + at if k else row["begun"], row["block"],
                                None if split else zlib.crc32(part), part if split else None))
                    at = to
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), [pa.int32(), pa.int64(), pa.int64(),
                                                                pa.int64(), pa.binary()])],
                    names=["shard", "start", "block", "crc", "part"])

    pieces = (spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
              .mapInArrow(run, "shard int, start long, block long, crc long, part binary"))
    joined = F.array_sort(F.collect_list(F.when(F.col("part").isNotNull(), F.struct("block", "part"))))
    sums = (pieces.groupBy("shard", "start").agg(F.max("crc").alias("crc"), joined.alias("parts"))
            .select("shard", "start", F.coalesce("crc", F.crc32(F.aggregate(
                "parts", F.lit(b""), lambda all_, x: F.concat(all_, x["part"])))).alias("ids_crc32")))
    index = spark.read.schema("doc_id long, shard int, start long, n_tokens long").parquet(
        f"{path}/index")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")))
    return (index.join(sums, ["shard", "start"]).join(shards, "shard")
            .select("doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens",
                    "ids_crc32"))


def token_file_directory(spark: SparkSession, data_dir: str, path: str | None = None,
                         vocabulary: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the token files of all documents and list the documents as read back from them."""
    path = path or new_work_dir(spark, "token_files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path,
                      vocabulary or default_vocabulary(), end_id)
    return read_token_files(spark, path)
