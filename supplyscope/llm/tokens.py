"""Tokenise documents and fingerprint the ids and their decoded text.

Null and empty texts have no ids. Repeated rows each get a row. Extra columns
are ignored. The vocabulary file must be readable under the same path on every
executor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from supplyscope.llm.byte_bpe import default_vocabulary, encoder


def encode_documents(docs: DataFrame, vocabulary: str, keep_ids: bool = True) -> DataFrame:
    """``doc_id``, ``n_tokens``, hashes of the ids and of the decoded text, and ``ids``.

    ``ids`` is binary, little-endian unsigned 32-bit; ``keep_ids=False`` leaves
    it out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for batch in batches:
            ids = [bpe.encode(text) for text in batch.column("text").to_pylist()]
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(bpe.decode(x).encode()).hexdigest()
                                            for x in ids], pa.string())}
            if keep_ids:
                columns["ids"] = pa.array(ids, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, schema + ", ids binary" * keep_ids)


def token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            vocabulary or default_vocabulary(), keep_ids=False)
