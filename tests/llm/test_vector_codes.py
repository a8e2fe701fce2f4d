"""Vector codes against plain k-means that compares every part with every entry."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from supplyscope.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def plain_codes(vectors: dict[int, list[float]]) -> tuple[dict[int, tuple[str, int]], list]:
    whole = {k: [math.floor(1024 * x) for x in v] for k, v in sorted(vectors.items())}
    size = len(next(iter(whole.values()))) // 4
    parts = {k: [v[p * size:(p + 1) * size] for p in range(4)] for k, v in whole.items()}
    books = [[parts[k][p] for k in list(parts)[:256]] for p in range(4)]

    def nearest(part: list[int], book: list[list[int]]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(4):
        for p, book in enumerate(books):
            members = {}
            for v in parts.values():
                members.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(c) // len(c) for c in zip(*members[n])] if n in members else entry
                        for n, entry in enumerate(book)]
    found = {k: [nearest(v[p], books[p]) for p in range(4)] for k, v in parts.items()}
    return {k: ("".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f)) for k, f in found.items()}, books


@pytest.mark.parametrize("count", [600, 9])
def test_codes_equal_plain_k_means(spark, count):
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(12, 8)) / 3
    # Coarse steps make ties and repeated vectors.
    vectors = {k: (np.round((centres[k % 12] + pick.normal(size=8) / 9) * 16) / 16).tolist() for k in range(count)}
    odd = [(9_000, None, 1, ""), (9_001, [1.0, None] * 4, 1, ""), (9_002, [float("nan")] * 8, 1, ""),
           (9_003, [float("-inf")] * 8, 1, ""), (9_004, [], 1, "")]
    rows = [(k, v, k % 3 or None, "clash") for k, v in vectors.items()] + odd
    coded, books = vector_codes.vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(3))
    want, entries = plain_codes(vectors)
    assert {r["vec_id"]: (r["codes"].hex(), r["error"]) for r in coded.collect()} == want
    assert [b.astype(int).tolist() for b in books] == entries


def test_short_vectors_missing_ids_and_empty_table(spark):
    rows = [(None, [0.5] * 4, None, ""), (1, [0.5], None, ""), (1, [0.25] * 5, None, ""), (2, [1e30] * 5, None, "")]
    coded, books = vector_codes.vector_codes(spark.createDataFrame(rows, SCHEMA))
    assert coded.count() == 4 and coded.agg(F.sum("error")).first()[0] == 0 and books[0].max() == 1024 * 1024
    assert vector_codes.vector_codes(spark.createDataFrame([], SCHEMA))[0].count() == 0
