"""Stages of the corpus pipeline on rows with repeated and missing ids. All texts are made up."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def text(seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcde", k=5)) for _ in range(60))


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    rows = [(1, text(1))] * 3 + [(None, text(2)), (None, text(3)), (4, text(4)), (4, text(5)), (None, text(4)),
                                 (6, text(1) + " more")]
    path = str(tmp_path_factory.mktemp("docs") / "d")
    spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string").write.parquet(path)
    return spark.read.parquet(path)


def test_one_row_of_each_group_stays(spark, docs, sf001):
    got = corpus_pipeline.drop_copies(spark, docs, sf001).collect()
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter(
        [(1, text(1)), (None, text(2)), (None, text(3)), (4, text(4)), (4, text(5)), (6, text(1) + " more")])
    got = corpus_pipeline.drop_near_copies(spark, docs, sf001).collect()
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter(
        [(1, text(1)), (None, text(2)), (None, text(3)), (4, text(4)), (4, text(5))])


def test_mix_takes_each_row_for_itself(spark, docs, sf001):
    got = Counter(r["text"] for r in corpus_pipeline.mix(spark, docs, sf001).collect())
    # One and a half epochs of nine rows, the last document whole.
    assert sum(got.values()) in (13, 14) and 3 <= got[text(1)] <= 6 and 1 <= got[text(2)] <= 2


def test_columns_with_any_name_and_empty_tables(spark, docs, sf001, tmp_path):
    names = ["score", "times", "row", "whole", "size", "target", "_row", "component_id"]
    docs.select("*", *[F.lit(n).alias(n) for n in names]).write.parquet(str(tmp_path / "wide"))
    wide = spark.read.parquet(str(tmp_path / "wide"))
    wide.limit(0).write.parquet(str(tmp_path / "none"))
    none = spark.read.schema(wide.schema).parquet(str(tmp_path / "none"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, wide, sf001)
        assert got.columns == wide.columns and all(r["score"] == "score" and r["times"] == "times" for r in got.collect())
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, sf001).isEmpty()
