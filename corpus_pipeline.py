"""From raw documents to token ids: filter, deduplicate, mix and tokenise a corpus.

Each stage takes the documents that the stage before has kept, as written to
Parquet, and all but the last return them with the columns of ``documents``.

Defined cases, in every stage:

* Ids may repeat or be missing: stages tell rows apart by their place in the files.
* Null texts count as empty. Empty texts are scored like others, are copies of each
  other, are no near copies of anything, cost nothing in the mix and have no tokens.
* Further columns are carried along unchanged, whatever their names.
* Without documents every stage gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.byte_bpe import default_vocabulary
from supplyscope.llm.exact_dedup import exact_groups
from supplyscope.llm.mixing import mix_sources, with_quality
from supplyscope.llm.near_duplicates import near_groups
from supplyscope.llm.quality import CUT_SCORE, is_held_out, learn_quality, score_documents
from supplyscope.llm.tokens import encode_documents
from supplyscope.session import new_work_dir


def with_rows(docs: DataFrame) -> DataFrame:
    """The columns that stages work on, with all of a row's columns in ``whole``.

    ``row`` is a 64-bit hash of the row's place in the Parquet files.
    """
    return docs.select(F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("row"),
                       "doc_id", "text", "source", F.struct("*").alias("whole"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score reaches the cut."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out())
    scored = score_documents(docs.select("text", F.struct("*").alias("whole")), learn_quality(docs, labels))
    return scored.filter(F.col("score") >= CUT_SCORE).select("whole.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    rows = with_rows(docs)
    kept = exact_groups(rows, row="row").filter("kept").select("row")
    return rows.join(kept, "row", "left_semi").select("whole.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    rows = with_rows(docs)
    groups = near_groups(rows.select(F.col("row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    # The smallest id stays; rows without one come last.
    first = (rows.select("row", "doc_id").join(groups, "row").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first"))
             .select("first.row"))
    return rows.join(first, "row", "left_semi").select("whole.*")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Whole documents as often as the mix of sources takes them, better ones first.

    The document at the end of a source's budget is taken whole. Texts without
    words cost nothing and stay.
    """
    rows = with_rows(docs)
    taken = mix_sources(with_quality(spark, rows, data_dir), quality="score", row="row")
    times = (taken.withColumn("times", F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size")))
                              .otherwise(1)).filter("times > 0").select("row", "times"))
    return (rows.join(times, "row").select("whole", F.explode(F.sequence(F.lit(1), "times")))
            .select("whole.*"))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encode_documents(docs, default_vocabulary())


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("token ids", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    path = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        made = stage(spark, docs, data_dir)
        made.write.parquet(f"{path}/{number}")
        docs = spark.read.schema(made.schema).parquet(f"{path}/{number}")
    return docs
