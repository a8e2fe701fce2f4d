"""Near-duplicate vectors by an epsilon grid order join.

Vectors of one label link when their cosine similarity is at least a threshold;
for unit vectors that is a distance of at most epsilon.

1. The leading principal directions are estimated from at most ``SAMPLE_ROWS``
   vectors. They only decide the order; any directions give the same links.
2. Every vector is projected, its coordinates cut into cells of width epsilon, and
   the table sorted by label and cells across all tasks. The sorted sequence is
   stored in blocks of at most ``BLOCK_ROWS`` vectors with the range of their
   coordinates.
3. Pairs of blocks whose ranges are within epsilon meet. Inside a pair, sequence
   intervals are halved again and again; intervals further apart than epsilon are
   skipped, small ones compared in double precision.

Equal vectors are merged first and counted, so a vector repeated in a third of all
rows is one entry. A pair of blocks returns link counts per vector and only as
many links as connect its groups. All vectors take part, without caps.

Vectors that are null, zero, or hold null or non-finite components, and those
without a label, link with nothing. Vectors of different lengths never link.
Rows that repeat a ``vec_id`` are vectors of their own. Rows without an id link like
others; ``component_id`` is null, and such rows are kept, if no row of their group has
an id. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.components import components
from supplyscope.session import new_work_dir

SAMPLE_ROWS, DIRECTIONS, BLOCK_ROWS, SMALL = 5_000, 6, 1_024, 128
BLOCK = ("label string, block long, size int, low array<double>, high array<double>, "
         "ids binary, copies binary, vectors binary")


def principal_directions(vectors: DataFrame) -> np.ndarray:
    """Leading principal directions of a bounded sample, one per row."""
    rows = [r["unit"] for r in vectors.select("unit", "node").orderBy("node").limit(SAMPLE_ROWS).collect()]
    width = max(map(len, rows), default=1)
    x = np.array([r for r in rows if len(r) == width]).reshape(-1, width)
    spread = np.cov(x, rowvar=False).reshape(width, width) if len(x) > 1 else np.eye(width)
    return np.linalg.eigh(spread)[1][:, ::-1][:, :DIRECTIONS].T


def projections(units: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Coordinates along the directions; zeros where the lengths differ."""
    if units.shape[1] != directions.shape[1]:
        return np.zeros((len(units), len(directions)))
    return units @ directions.T


def join_intervals(a: np.ndarray, b: np.ndarray, pa_: np.ndarray, pb: np.ndarray, least: float,
                   same: bool, at: tuple[int, int] = (0, 0)) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all linked pairs between two sequence intervals."""
    gap = np.maximum(0, np.maximum(pa_.min(0) - pb.max(0), pb.min(0) - pa_.max(0)))
    if gap @ gap > (2 - 2 * least) * (1 + 1e-9) + 1e-12:
        return
    if max(len(a), len(b)) <= SMALL:
        i, j = np.nonzero(a @ b.T >= least)
        if same and at[0] == at[1]:
            i, j = i[i < j], j[i < j]
        yield i + at[0], j + at[1]
        return
    halves = [[(0, len(x))] if len(x) <= SMALL else [(0, len(x) // 2), (len(x) // 2, len(x))]
              for x in (a, b)]
    for s, t in halves[0]:
        for u, v in halves[1]:
            if not same or at[0] + s <= at[1] + u:
                yield from join_intervals(a[s:t], b[u:v], pa_[s:t], pb[u:v], least, same,
                                          (at[0] + s, at[1] + u))


def near_vectors(vectors: DataFrame, least: float = 0.98, path: str | None = None) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id``, ``kept`` for each row of ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` (array of numbers) and ``label``.
    """
    spark = vectors.sparkSession
    path = path or new_work_dir(spark, "near_vectors")
    wide = vectors.select("vec_id", F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    unit = F.when(F.expr("label is not null and norm > 0 and norm < double('infinity')"),
                  F.transform("v", lambda x: x / F.col("norm")))
    # Equal vectors of a label are one node, named by their hash.
    rows = (wide.withColumn("norm", norm).select("vec_id", "label", unit.alias("unit"))
            .withColumn("node", F.when(F.col("unit").isNotNull(), F.xxhash64("label", "unit"))))
    merged = (rows.filter("node is not null").groupBy("node", "label", "unit")
              .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")).checkpoint())
    directions = principal_directions(merged)
    epsilon = float(np.sqrt(2 - 2 * least))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch.column("unit").to_pylist()
            found = [np.floor(projections(np.array([u]), directions)[0] / epsilon).astype(int).tolist()
                     for u in units]
            yield batch.append_column("cells", pa.array(found, pa.list_(pa.int64())))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        number, rows = TaskContext.get().partitionId() << 32, []

        def full() -> pa.RecordBatch:
            units = np.array([r["unit"] for r in rows])
            at = projections(units, directions)
            return pa.RecordBatch.from_pylist([{
                "label": rows[0]["label"], "block": number, "size": len(rows),
                "low": at.min(0).tolist(), "high": at.max(0).tolist(), "vectors": units.tobytes(),
                "ids": np.array([r["node"] for r in rows], np.int64).tobytes(),
                "copies": np.array([r["copies"] for r in rows], np.int64).tobytes()}], layout)

        for batch in batches:
            for row in batch.to_pylist():
                if rows and (len(rows) == BLOCK_ROWS or row["label"] != rows[0]["label"]
                             or len(row["unit"]) != len(rows[0]["unit"])):
                    yield full()
                    number, rows = number + 1, []
                rows.append(row)
        if rows:
            yield full()

    layout = pa.schema([("label", pa.string()), ("block", pa.int64()), ("size", pa.int32()),
                        ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())),
                        ("ids", pa.binary()), ("copies", pa.binary()), ("vectors", pa.binary())])
    order = ["label", F.size("unit"), "cells", "node"]
    (merged.select("label", "unit", "node", "copies")
     .mapInArrow(cells, "label string, unit array<double>, node long, copies long, cells array<long>")
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(blocks, BLOCK).write.parquet(f"{path}/blocks"))
    stored = spark.read.schema(BLOCK).parquet(f"{path}/blocks")

    # Blocks meet by label and by the cells that they span along the first direction.
    span = stored.select("label", "block", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low")[0] / epsilon) - 1, F.floor(F.col("high")[0] / epsilon))).alias("cell"))
    ends = span.select("label", F.col("block").alias("other"), F.col("low").alias("low2"),
                       F.col("high").alias("high2"), "cell")
    apart = F.aggregate(F.zip_with(F.zip_with("low", "high2", lambda x, y: x - y),
                                   F.zip_with("low2", "high", lambda x, y: x - y),
                                   lambda x, y: F.greatest(F.lit(0.0), x, y)),
                        F.lit(0.0), lambda s, x: s + x * x)
    pairs = (span.join(ends, ["label", "cell"]).filter(F.col("block") <= F.col("other"))
             .filter(apart <= epsilon ** 2 * (1 + 1e-9) + 1e-12).select("block", "other").distinct())

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids, copies = ([np.frombuffer(r[k + s], np.int64) for s in ("", "2")]
                               for k in ("ids", "copies"))
                a, b = (np.frombuffer(r["vectors" + s]).reshape(len(i), -1)
                        for s, i in zip(("", "2"), ids))
                same = r["block"] == r["other"]
                seen = [np.zeros(len(i), np.int64) for i in ids]
                group, out = np.arange(len(a) + len(b)), []
                if a.shape[1] == b.shape[1]:
                    found = join_intervals(a, b, projections(a, directions),
                                           projections(b, directions), least, same)
                    for i, j in found:
                        np.add.at(seen[0], i, copies[1][j])
                        np.add.at(seen[1], j, copies[0][i])
                        shift = 0 if same else len(a)
                        # Keep a link only where it joins two groups of this pair of blocks.
                        while len(open_ := np.flatnonzero(group[i] != group[j + shift])):
                            x, y = i[open_[0]], j[open_[0]]
                            out.append((ids[0][x], ids[1][y], 0))
                            group[group == group[x]] = group[y + shift]
                for i, n in zip(ids, seen):
                    out += [(v, None, c) for v, c in zip(i[n > 0], n[n > 0])]
                yield pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], pa.int64())
                                                  for k in range(3)], names=["a", "b", "n"])

    second = stored.select(F.col("block").alias("other"), F.col("ids").alias("ids2"),
                           F.col("copies").alias("copies2"), F.col("vectors").alias("vectors2"))
    (pairs.join(stored.select("block", "ids", "copies", "vectors"), "block").join(second, "other")
     .mapInArrow(links, "a long, b long, n long").write.parquet(f"{path}/links"))
    found = spark.read.schema("a long, b long, n long").parquet(f"{path}/links")
    groups = components(found.filter("b is not null").select("a", "b"))
    counts = found.filter("b is null").groupBy("a").agg(F.sum("n").alias("others"))
    classes = (merged.join(groups, "node", "left").join(counts, F.col("node") == F.col("a"), "left")
               .select("node", "vec_id", F.coalesce("component", "node").alias("component"),
                       (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")))
    first = classes.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    linked = classes.join(first, "component").select("node", "n_links", "component_id")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (rows.select("vec_id", "node").join(linked, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with equal labels and a cosine of 0.98 or more."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
