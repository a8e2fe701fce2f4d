"""Rank documents by quality with a Bradley-Terry model.

The model scores a document by a weighted sum of text features. It is learned
from preferences: of a document labelled good and one labelled bad, the good one
should score higher, with probability ``1 / (1 + exp(-(score difference)))``.
Minimising the logistic loss over feature differences gives the weights.

A cut is then set at the quantile of the training scores that matches the share
of bad labels, and scores are mapped to (0, 1) so that the cut lies at
``CUT_SCORE``.

Learning uses at most ``sample_rows`` labelled documents, chosen by a hash of
their ids; everything else covers all rows and whole texts. Without labels of
both kinds every document scores the same: the share of good labels, or 0.5
without labels. Null and empty texts have the features of a text without words.
Repeated rows each get a row; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CUT_SCORE = 0.3
SAMPLE_ROWS = 20_000
PAIRS = 200_000
UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
DIGITS, BLANKS = b"0123456789", b" \t\n\r\x0b\x0c"
STOPS = b".,;:?'\"()-"
SYMBOLS = bytes(set(range(33, 127)) - set(UPPER + LOWER + DIGITS + STOPS))


def features(text: str | None) -> tuple[float, ...]:
    """Shares of letter cases, digits, punctuation, symbols and blanks among the
    bytes; shares of repeated words, lines and neighbours; word length; length."""
    text = text or ""
    raw = text.encode()
    size = len(raw) or 1
    share = [(len(raw) - len(raw.translate(None, chars))) / size
             for chars in (UPPER, LOWER, DIGITS, STOPS, SYMBOLS, BLANKS)]
    words, lines = text.split(), text.split("\n")
    n = len(words) or 1
    return (*np.sqrt(share), sum(map(eq, words, words[1:])) / n, len(set(words)) / n,
            len(set(words)) / n ** 0.8, len(set(lines)) / len(lines),
            np.log1p(len(raw) / n), np.log1p(n))


def fit_preferences(x: np.ndarray, good: np.ndarray, seed: int = 7) -> dict:
    """Weights from preference pairs, and the map from raw scores to (0, 1)."""
    if not len(good) or good.all() or not good.any():
        return {"constant": float(good.mean()) if len(good) else 0.5}
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = (x - centre) / spread
    pick = np.random.default_rng(seed)
    diff = (z[pick.choice(np.flatnonzero(good), PAIRS)]
            - z[pick.choice(np.flatnonzero(~good), PAIRS)])
    w, ridge = np.zeros(x.shape[1]), 1e-3 * np.eye(x.shape[1])
    for _ in range(25):  # Newton steps on the mean logistic loss
        p = 1 / (1 + np.exp(np.clip(diff @ w, -500, 500)))
        gradient = diff.T @ p / PAIRS - ridge @ w
        curvature = (diff * (p * (1 - p))[:, None]).T @ diff / PAIRS + ridge
        step = np.linalg.solve(curvature, gradient)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    raw = z @ w
    cut = np.quantile(raw, np.mean(~good), method="midpoint")
    return {"centre": centre, "spread": spread, "w": w, "cut": cut}


def score(model: dict, x: np.ndarray) -> np.ndarray:
    """Scores in (0, 1) of feature rows."""
    if "constant" in model:
        return np.full(len(x), model["constant"])
    raw = ((x - model["centre"]) / model["spread"]) @ model["w"] - model["cut"]
    return 1 / (1 + np.exp(-np.clip(raw + np.log(CUT_SCORE / (1 - CUT_SCORE)), -30, 30)))


def rows_of(texts: pd.Series) -> np.ndarray:
    return np.array([features(t) for t in texts], float).reshape(len(texts), -1)


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict:
    """Fit the model on ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``docs``."""
    # The sample has at most sample_rows ids, so it is broadcast.
    sample = (labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"good": part["quality"] == 1, "x": list(rows_of(part["text"]))})

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .mapInPandas(run, "good boolean, x array<double>").toPandas())
    return fit_preferences(np.array(rows["x"].tolist()), rows["good"].to_numpy(bool))


def score_documents(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` with a ``score``: (0, 1), higher for better documents. It replaces a column of that name."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(score(model, rows_of(texts)))

    return docs.withColumn("score", scored("text"))


def is_held_out() -> Column:
    """One document in five, by a checksum of its id, never teaches the model."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it passes the cut."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out())
    scored = score_documents(docs.select("doc_id", "text"), learn_quality(docs, labels))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= CUT_SCORE).cast("int").alias("predicted"))
