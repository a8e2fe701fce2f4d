"""Product codes of vectors with exact ball k-means.

Vectors are scaled to whole numbers and cut into ``PARTS`` equal parts. Each part
position has a codebook of at most 256 entries, so a vector is stored as one byte
per part. Codebooks are improved by k-means rounds in which every part finds its
nearest entry exactly, without being compared with all of them:

* The parts of an entry form a ball. An entry can only lose parts to neighbours:
  entries no further away than twice the ball's radius.
* A part nearer to its entry than half the way to the nearest neighbour lies in the
  stable core and stays without further work.
* Between core and radius, a part is compared with the neighbours within twice its own
  distance. Rings of similar distance share one matrix of comparisons.

Vectors stay distributed. Every round writes them with their current entries, which
are the balls of the next round, so a lost executor costs one round at most. The driver holds
the codebooks and their sums, whose size doesn't depend on the number of vectors.

Defined cases: vectors that are null or empty, or hold null or non-finite components are
left out. Shorter vectors count as ending in zeros. Components beyond ``MOST`` count as
``MOST``, which keeps all arithmetic exact. Entries start from the smallest ids; rows
without an id come last and repeated ids by their components. With fewer than 256 vectors,
codebooks are as small. An empty table gives an empty result. Extra columns are kept out.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.operators.joins import join_dimension
from supplyscope.session import new_work_dir

PARTS, ENTRIES, ROUNDS, SCALE, MOST = 4, 256, 4, 1024, 1024


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the scaled vector ``v`` of all valid rows."""
    x = F.col("embedding").cast("array<double>")
    bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    scaled = F.transform(x, lambda c: F.floor(F.greatest(F.lit(-MOST), F.least(F.lit(MOST), c)) * SCALE).cast("int"))
    return vectors.filter((F.size(x) > 0) & ~bad).select("vec_id", "label", scaled.alias("v"))


def distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all entries, exact for whole numbers."""
    return (x * x).sum(1)[:, None] + (entries * entries).sum(1) - 2 * (x @ entries.T)


def reassign(x: np.ndarray, book: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and the squared distance to it, ties to the lower index.

    ``own`` is any entry for each part; the nearer it is, the less is compared.
    """
    best, least = own.copy(), ((x - book[own]) ** 2).sum(1)
    between = distances(book, book)
    by_distance = np.argsort(between, axis=1, kind="stable")
    order = np.argsort(own, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(own[order])) + 1) if len(own) else []:
        entry = own[rows[0]]
        near = by_distance[entry]
        # How many entries lie within twice the distance: one, the entry itself, in the core.
        ring = np.searchsorted(between[entry][near], 4 * least[rows], side="right")
        inner = 1
        while inner < ring.max():
            outer = min(4 * inner, len(near))
            members = rows[(ring > inner) & (ring <= outer)]
            if len(members):
                candidates = np.sort(near[:outer])
                found = distances(x[members], book[candidates])
                first = found.argmin(1)
                best[members], least[members] = candidates[first], found[np.arange(len(members)), first]
            inner = outer
    return best, least


def split(v: np.ndarray) -> list[np.ndarray]:
    return np.array_split(v, PARTS, axis=1)


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors of an Arrow column as rows of whole numbers in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float64)


def code_matrix(column: pa.BinaryArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, PARTS)


def assign(rows: DataFrame, books: list[np.ndarray], width: int) -> DataFrame:
    """``rows`` (``vec_id``, ``label``, ``v``, ``codes``) with new codes and the ``error`` of the vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = code_matrix(batch.column("codes"))
            codes, error = np.zeros_like(own), np.zeros(len(own))
            for k, (x, book) in enumerate(zip(split(matrix(batch.column("v"), width)), books)):
                codes[:, k], least = reassign(x, book, own[:, k].astype(np.int64))
                error += least
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("v"),
                 pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error.astype(np.int64))],
                names=["vec_id", "label", "v", "codes", "error"])

    ids, labels = (rows.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    return rows.mapInArrow(run, f"vec_id {ids}, label {labels}, v array<int>, codes binary, error long")


def entry_sums(rows: DataFrame, width: int) -> DataFrame:
    """Count and component sums of the parts of each entry: ``part``, ``entry``, ``n``, ``at``, ``total``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((PARTS, ENTRIES), np.int64)
        totals = [np.zeros((ENTRIES, x.shape[1]), np.int64) for x in split(np.zeros((1, width)))]
        for batch in batches:
            codes = code_matrix(batch.column("codes"))
            for k, x in enumerate(split(matrix(batch.column("v"), width).astype(np.int64))):
                np.add.at(totals[k], codes[:, k], x)
                counts[k] += np.bincount(codes[:, k], minlength=ENTRIES)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
             pa.array([totals[p][e].tolist() for p, e in zip(part, entry)], pa.list_(pa.int64()))],
            names=["part", "entry", "n", "totals"])

    made = rows.select("v", "codes").mapInArrow(run, "part long, entry long, n long, totals array<long>")
    return (made.select("part", "entry", "n", F.posexplode("totals").alias("at", "total"))
            .groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))


def vector_codes(vectors: DataFrame, path: str | None = None) -> tuple[DataFrame, list[np.ndarray]]:
    """``vec_id``, ``label``, ``codes`` (one byte a part) and ``error`` per vector, and the codebooks.

    ``vectors`` has ``vec_id``, ``embedding`` (array of numbers) and ``label``. ``error`` is
    the squared distance between the scaled vector and its entries.
    """
    spark = vectors.sparkSession
    path = path or new_work_dir(spark, "vector_codes")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.schema(table.schema).parquet(f"{path}/{name}")

    whole = whole_vectors(vectors)
    width = max(whole.agg(F.max(F.size("v"))).first()[0] or 0, PARTS)
    padded = F.slice(F.concat("v", F.array_repeat(F.lit(0), width)), 1, width)
    rows = whole.select("vec_id", "label", padded.alias("v"), F.lit(bytes(PARTS)).alias("codes"))
    first = rows.select("vec_id", "v").orderBy(F.col("vec_id").asc_nulls_last(), "v").limit(ENTRIES).collect()
    books = split(np.array([r["v"] for r in first], np.float64).reshape(-1, width))
    for number in range(ROUNDS if first else 0):
        rows = stored(assign(rows, books, width), f"round{number}").drop("error")
        for s in entry_sums(rows, width).collect():
            books[s["part"]][s["entry"], s["at"]] = s["total"] // s["n"]
    return stored(assign(rows, books, width), "codes").drop("v"), books


def codes_with_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of its label and a digest of the codebooks."""
    coded, books = vector_codes(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = sha256(",".join(str(int(c)) for book in books for c in book.ravel()).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")).checkpoint()
    return (join_dimension(coded, labels, F.col("label").eqNullSafe(F.col("_label")), labels.count(), "inner")
            .select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))
