"""Format preference data: one prompt, two completions, loss on answers only.

The turns that a chosen and a rejected conversation have in common at their start
are rendered once, as the prompt. What follows becomes a completion of each side.
A completion comes as token ids and as labels; labels repeat the ids of the
assistant's words and the end mark after them and are ``IGNORED`` elsewhere, so other
roles and headers add no loss.

Input rows are turns: ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn``,
``role``, ``text``. Order is by turn, then role and text; exactly repeated turns
count once. A null text is empty, a null role is written as ``unknown``. A pair with
one side only has that side as completion and an empty one for the other; equal sides
are all prompt. Rows with another side, or without a pair, are ignored, and so are extra
columns. One pair is one output row and is held as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.llm.byte_bpe import PieceEncoder, default_vocabulary, encoder

IGNORED = -100


def common_turns(chosen: list, rejected: list) -> int:
    """Number of leading turns that both conversations share."""
    same = 0
    while same < min(len(chosen), len(rejected)) and chosen[same] == rejected[same]:
        same += 1
    return same


def rendered(turns: list[tuple[str, str]], bpe: PieceEncoder, end_id: int) -> tuple[list, list]:
    """Ids and labels of some turns."""
    ids, labels = [], []
    for role, text in turns:
        head = np.frombuffer(bpe.encode(f"{role}:\n"), "<u4").tolist()
        body = [*np.frombuffer(bpe.encode(text), "<u4").tolist(), end_id]
        ids += head + body
        labels += [IGNORED] * len(head) + (body if role == "assistant" else [IGNORED] * len(body))
    return ids, labels


def format_preferences(turns: DataFrame, vocabulary: str | None = None, end_id: int = 50256) -> DataFrame:
    """``pair_id``, ``prompt_turns``, ``prompt_ids``, then ids and labels of both completions."""
    vocabulary = vocabulary or default_vocabulary()
    names = ["pair_id", "prompt_turns", "prompt_ids", "chosen_ids", "chosen_labels", "rejected_ids",
             "rejected_labels"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                sides = [[(t["role"], t["text"]) for t in row[s]] for s in ("chosen", "rejected")]
                n = common_turns(*sides) if all(sides) else 0
                prompt, _ = rendered(sides[0][:n], bpe, end_id)
                out.append((row["pair_id"], n, prompt, *rendered(sides[0][n:], bpe, end_id),
                            *rendered(sides[1][n:], bpe, end_id)))
            if out:
                kinds = [pa.int64(), pa.int32()] + [pa.list_(pa.int32())] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                 names=names)

    turn = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    sides = [F.array_sort(F.collect_set(F.when(F.col("side") == s, turn))).alias(s)
             for s in ("chosen", "rejected")]
    pairs = (turns.filter(F.col("side").isin("chosen", "rejected") & F.col("pair_id").isNotNull())
             .groupBy("pair_id").agg(*sides))
    return pairs.mapInArrow(run, "pair_id long, prompt_turns int" + "".join(
        f", {n} array<int>" for n in names[2:]))
