"""Training-data operations against brute-force versions, round trips and held-out labels.

All texts, numbers and addresses below are made up for these tests.
"""

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from supplyscope.llm import (embeddings, exact_dedup, mixing, near_duplicates, preferences, pseudonyms,
                             quality, repeats, suffix_runs, token_files, tokens)
from supplyscope.llm.byte_bpe import default_vocabulary, encoder
from supplyscope.llm.components import components

SCHEMA = "doc_id long, text string, source string, size string"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdeé", k=pick.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Near copies, exact copies, empty, null, blank, periodic and long texts; a clashing column."""
    base, pick, out = words(1, 300), random.Random(2), []
    for k in range(40):
        text = list(base)
        for at in pick.sample(range(300), k // 4):
            text[at] = f"x{k}"
        out.append(" ".join(text))
    out += [" ".join(words(k, 60)) + " " + " ".join(base[50:150]) for k in range(3, 9)]
    out += [out[0], out[0].upper(), out[0] + "\n", "", None, " \n ", "one", "One two", "one  two", "ab " * 400,
            " ".join(words(9, 30_000)), "<|endoftext|> x  y　　 z!! 12\r\n\tà  b 🙂"]
    return [(k, t, None if k % 7 == 0 else f"s{k % 3}", "clash") for k, t in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def groups(ids, links) -> dict:
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components(spark):
    links = [(k, k + 1) for k in range(0, 30)] + [(50, k) for k in range(51, 60)] + [(7, 7), (70, 71)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == groups({x for e in links for x in e}, links)


@pytest.mark.parametrize("width, num, den", [(3, 9, 10), (5, 8, 10)])
def test_near_groups(docs, rows, width, num, den):
    sets = {}
    for k, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(found[i:i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b])]
    want = groups(sets, links)
    got = near_duplicates.near_groups(docs, width, num, den).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == \
        {k: (len(sets[k]), want[k]) for k in sets}


@pytest.mark.parametrize("most", [repeats.BATCH_BYTES, 1000])
def test_repeats(docs, rows, monkeypatch, most):
    monkeypatch.setattr(repeats, "BATCH_BYTES", most)
    length, texts = 100, {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[k:k + length] for t in texts.values() for k in range(len(t) - length + 1))
    want = {}
    for doc, text in texts.items():
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - length + 1):
            if seen[text[k:k + length]] > 1:
                gone[k:k + length] = True
        want[doc] = (len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()),
                     bytes(b for b, g in zip(text, gone) if not g))
    got = repeats.remove_repeats(docs, length).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == want


def test_texts_are_moved_once(spark):
    shared = " ".join(words(5, 60))
    made = spark.createDataFrame([(k, " ".join(words(k + 100, 60)) + shared) for k in range(30)], "doc_id long, text string")
    got = repeats.remove_repeats(made, 100)
    assert all(r["n_removed"] >= len(shared.encode()) for r in got.collect())
    assert "ReusedExchange" in got._jdf.queryExecution().executedPlan().toString()


def test_common_footer_is_not_held_in_one_task(spark, monkeypatch):
    def most(contexts, length, whole=repeats.repeated_starts):
        assert sum(len(c[0]) for c in contexts) < 20_000
        return whole(contexts, length)

    monkeypatch.setattr(repeats, "BATCH_BYTES", 10_000)
    monkeypatch.setattr(repeats, "repeated_starts", most)
    footer = " ".join(words(5, 60))
    made = spark.createDataFrame([(k, " ".join(words(k + 100, 60)) + footer) for k in range(300)], "doc_id long, text string")
    got = repeats.remove_repeats(made, 100).collect()
    assert len(got) == 300 and all(r["n_spans"] == 1 and r["n_removed"] >= len(footer.encode()) for r in got)


def test_merge_of_suffix_runs():
    pick = random.Random(3)
    entries = [("".join(pick.choices("ab", k=pick.randint(0, 12))).encode(), b"l", k) for k in range(300)]
    merged = list(suffix_runs.merge_runs([suffix_runs.pack_run(entries[k::7]) for k in range(7)]))
    assert [m[1] for m in merged] == sorted(e[0] for e in entries)
    last = b""
    for shared, suffix, *_ in merged:
        assert shared == len(os.path.commonprefix([last, suffix]))
        last = suffix


def test_exact_groups(docs, rows):
    same = {}
    for k, text, *_ in rows:
        same.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), k))
    want = {k: (min(g)[1], len(g)) for g in same.values() for _, k in g}
    got = exact_dedup.exact_groups(docs).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in got} == want


def test_exact_groups_of_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "a  b"), (1, "ab"), (2, "a b"), (2, "a b"), (None, "c"), (None, "c"), (3, "d"), (3, "e"), (4, "e")]
    got = exact_dedup.exact_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in got) == Counter(
        [(None, 2, 4, False), (1, 2, 4, False), (2, 2, 4, True), (2, 2, 4, False), (None, None, 2, True),
         (None, None, 2, False), (3, 3, 1, True), (3, 3, 2, True), (4, 3, 2, False)])


def test_equal_digests_with_different_texts(spark):
    members = spark.createDataFrame([(1, b"d", 3, 1, 3), (2, b"d", 3, 1, 3), (3, b"d", 3, 1, 3)],
                                    "doc_id long, digest binary, length int, keep_id long, group_size long")
    strays = spark.createDataFrame([(b"d", 2, "b"), (b"d", 3, "b")], "digest binary, doc_id long, bare string")
    got = exact_dedup.regroup(members, strays).collect()
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in got} == {(1, 1, 1), (2, 2, 2), (3, 2, 2)}


def test_tokens_and_token_files(spark, docs, rows, tmp_path):
    whole = Tokenizer.from_file(default_vocabulary())
    want = {r[0]: whole.encode(r[1] or "", add_special_tokens=False).ids for r in rows}
    got = tokens.encode_documents(docs, default_vocabulary()).collect()
    assert {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in got} == want
    token_files.write_token_files(docs, str(tmp_path / "t"), default_vocabulary(), 2)
    at = 0
    for r in sorted(token_files.read_token_files(spark, str(tmp_path / "t")).collect()):
        ids = np.array([*want[r["doc_id"]], 2], "<u4").tobytes()
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (at, len(ids) // 4, zlib.crc32(ids))
        at += len(ids) // 4


def test_words_are_cut_where_no_token_reaches_across():
    bpe, whole = encoder(default_vocabulary()), Tokenizer.from_file(default_vocabulary())
    pick = random.Random(8)
    made = ["".join(pick.choices("qxzjкщъéß語漢字かな한글ไทย", k=pick.randint(1, 40))) for _ in range(2_000)]
    assert any(len(bpe.fragments(w.encode())) > 2 for w in made)
    for word in made:
        assert b"".join(bpe.fragments(word.encode())) == word.encode()
        assert np.frombuffer(bpe.encode(word), "<u4").tolist() == whole.encode(word, add_special_tokens=False).ids


def test_mixture(docs):
    got = mixing.mix_sources(docs).toPandas()
    again = mixing.mix_sources(docs.repartition(3)).toPandas()
    assert got.set_index("doc_id")["taken"].to_dict() == again.set_index("doc_id")["taken"].to_dict()
    sums = got.fillna({"source": "-"}).groupby("source").agg({"size": "sum", "target": "first", "taken": "sum"})
    assert (abs(sums["taken"] - sums["target"]) <= 1).all() and (got["taken"] <= 2 * got["size"]).all()
    assert abs(sums["target"].sum() - 1.5 * sums["size"].sum()) < 1e-6 * sums["size"].sum()


def test_key_ranges_are_even_with_uneven_weights(spark):
    rows = spark.range(200_000).select(F.pow(F.rand(1), F.lit(6)).alias("w"), F.rand(2).alias("u"))
    counted = rows.groupBy(mixing.weight_class(F.col("w")).alias("class")).agg(F.count(F.lit(1)).alias("n"))
    classes = counted.agg(F.array_sort(F.collect_list(F.struct("class", "n"))).alias("classes"))
    got = (rows.crossJoin(classes).groupBy(mixing.key_range(-F.log("u") / F.col("w"), F.col("classes")).alias("r"))
           .count().toPandas()["count"])
    assert len(got) >= 90 and got.max() < 2 * mixing.ROWS_PER_RANGE


def test_targets_share_the_excess(spark):
    sizes = {"a": 100, "b": 5000, "c": 10, "d": 800, None: 3000}
    weights = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1]))
    # Share what is left by weight, fill sources at twice their size, and start again without them.
    want, left, open_ = {}, 1.5 * sum(sizes.values()), set(sizes)
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > 2 * sizes[s]}
        for s in full or open_:
            want[s] = 2 * sizes[s] if full else level * weights[s]
            left -= want[s] if full else 0
        open_ = open_ - full if full else set()
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"),
                                (3, 1, 2), 1.5, 2).collect()
    assert {r["source"]: r["target"] for r in got} == pytest.approx(want)


def test_repeated_and_missing_ids(spark, tmp_path):
    one, two, three = (" ".join(words(k, 80)) for k in (31, 32, 33))
    rows = [(1, one), (1, two), (None, one + " x"), (None, three), (None, three), (2, two), (3, None), (3, None)]
    made = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = near_duplicates.near_groups(made).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in got) == Counter(
        [(1, 1), (1, 1), (None, 1), (None, None), (None, None), (2, 1), (3, 3), (3, 3)])
    got = repeats.remove_repeats(made, 100).collect()
    sizes = {t: len(t.encode()) for t in (one, two, three)}
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"]) for r in got) == Counter(
        [(1, sizes[one], sizes[one]), (1, sizes[two], sizes[two]), (None, sizes[one] + 2, sizes[one]),
         (None, sizes[three], sizes[three]), (None, sizes[three], sizes[three]), (2, sizes[two], sizes[two]),
         (3, 0, 0), (3, 0, 0)])


def test_token_files_of_repeated_and_missing_ids(spark, tmp_path, monkeypatch):
    texts = [(None, "a b"), (None, None), (1, "c d e"), (1, "c d e"), (1, "f"), (2, " ".join(words(5, 50)))]
    token_files.write_token_files(spark.createDataFrame(texts, "doc_id long, text string"), str(tmp_path / "t"),
                                  default_vocabulary(), 2)
    whole = Tokenizer.from_file(default_vocabulary())
    want = [np.array([*whole.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for _, t in texts]
    got = token_files.read_token_files(spark, str(tmp_path / "t")).toPandas().sort_values("start")
    assert Counter(zip(got["n_tokens"], got["ids_crc32"])) == Counter((len(w) // 4, zlib.crc32(w)) for w in want)
    assert got["start"].tolist() == [0, *got["n_tokens"].cumsum()[:-1]]
    assert got["doc_id"].fillna(-1).tolist() == [-1, -1, 1, 1, 1, 2]


def test_vectors_with_repeated_and_missing_ids(spark):
    rows = [(None, [1.0, 0.0], 1), (1, [1.0, 0.01], 1), (1, [0.0, 1.0], 1), (None, [-1.0, 0.0], 1), (2, None, 1),
            (None, None, 1)]
    got = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert Counter(tuple(r) for r in got.collect()) == Counter(
        [(None, 1, 1, False), (1, 1, 1, True), (1, 0, 1, True), (None, 0, None, True), (2, 0, 2, True),
         (None, 0, None, True)])


def test_dates_of_all_years_stay_apart(spark):
    days = [f"{year}-03-04" for year in range(1390, 3000, 100)]
    got = [r["text"] for r in pseudonyms.pseudonymise(
        spark.createDataFrame([(d,) for d in days], "text string"), "k").collect()]
    assert len(set(got)) == len(days) and [d for d, g in zip(days, got) if d != g] == days[5:9] != got[5:9]


def test_mixture_prefers_good_documents(spark, sf001):
    scores = quality.document_quality(spark, sf001).select("doc_id", "score")
    got = mixing.mixture(spark, sf001).join(scores, "doc_id").filter("size > 0").toPandas()
    part = got[got["target"] % got["source_size"] > 0]
    more = part["taken"] > part["target"] // part["source_size"] * part["size"]
    assert part["score"][more].mean() > part["score"][~more].mean() + 0.1


def test_quality_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = quality.document_quality(spark, sf001).join(labels, "doc_id").filter("held_out")
    right, n = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 10 and right > 0.95


def test_quality_without_both_labels(docs, spark):
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    assert quality.learn_quality(docs, labels) == {"constant": 1.0}
    assert quality.learn_quality(docs, labels.limit(0)) == {"constant": 0.5}


def test_vectors(spark):
    pick = np.random.default_rng(4)
    base = pick.normal(size=(6, 8))
    rows = [(k, (base[k % 6] + pick.normal(size=8) * 0.12 * (k % 5)).tolist(), k % 2) for k in range(400)]
    rows += [(k, rows[0][1], 0) for k in range(400, 440)]
    rows += [(440, None, 0), (441, [0.0] * 8, 0), (442, [float("nan")] * 8, 0), (443, rows[0][1], None),
             (444, [1.0, None], 0), (445, [1.0, 2.0], 0), (446, [], 1)]
    ok = {k: (np.array(v) / np.linalg.norm(v), y) for k, v, y in rows if k < 440}
    links = [(a, b) for a, b in combinations(ok, 2) if ok[a][1] == ok[b][1] and ok[a][0] @ ok[b][0] >= 0.98]
    count, label = Counter(x for e in links for x in e), groups([r[0] for r in rows], links)
    got = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got.collect()} == \
        {k: (count[k], label[k]) for k in label}


def test_pseudonyms(spark):
    texts = ["pay 4502042686353506 or 4502 0426 8635 3506", "no 4502042686353507, 2024-02-30, 999.1.1.1, 3.14",
             "on 2024-02-29, 29.02.2024", "call +1 (386) 555-3733 or 386-555-3733", "at 14.124.157.49.",
             "ssn 123-45-6789", "to a.b1@mail.example.com", "", None]
    got = [r["text"] for r in pseudonyms.pseudonymise(
        spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "k").orderBy("doc_id").collect()]
    assert got[1] == texts[1] and got[7:] == ["", None]
    for old, new in zip(texts, got):
        if old and old != texts[1]:
            assert new != old and re.sub(r"\w+", "", new) == re.sub(r"\w+", "", old)
    cards = re.findall(r"\d[\d ]{14,}\d", got[0])
    assert len({c.replace(" ", "") for c in cards}) == 1
    year, month, day = re.search(r"(\d{4})-(\d\d)-(\d\d)", got[2]).groups()
    assert f"{day}.{month}.{year}" in got[2]
    assert len({"".join(re.findall(r"\d", n))[-10:] for n in got[3].split(" or ")}) == 1


def test_pseudonyms_of_neighbours(spark):
    # Made-up values; each must get the pseudonym that it gets when it stands alone.
    card, amex, phone, other = "4111 1111 1111 1111", "378282246310005", "555-123-4567", "555-987-6543"
    cases = [[card, "123"], [card, "12/27"], [phone, other], [phone, "2024-01-05"], [card, "123-45-6789"],
             [card, "01.02.2024"], [phone, card], [amex, card], [card, card, phone], ["12", card],
             ["+49 30 1234 5678", "2024-01-05"], [phone, "12@mail.example.com"], [card, "a.b1@mail.example.com"],
             [phone, "10.0.0.1"], ["1234567", phone, other], ["(386) 555-3733", "+1 (386) 555-3733", "x"]]
    alone = sorted({v for c in cases for v in c})
    texts = alone + [" ".join(c) for c in cases] + [phone + "x", " ".join(["7"] * 20_000)]
    got = [r["text"] for r in pseudonyms.pseudonymise(
        spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "k").orderBy("doc_id").collect()]
    new = dict(zip(alone, got))
    assert {v for v in alone if new[v] == v} == {"123", "12/27", "12", "1234567", "x"}
    assert got[len(alone):-2] == [" ".join(new[v] for v in c) for c in cases]
    assert got[-2] == phone + "x" and len(got[-1]) == len(texts[-1])


def test_pseudonyms_are_one_to_one(spark):
    n = pseudonyms.permute_number(F.col("id"), (189, 773), "k", "date")
    got = spark.range(189 * 773).select(n.alias("n")).agg(F.countDistinct("n"), F.min("n"), F.max("n")).first()
    assert list(got) == [189 * 773, 0, 189 * 773 - 1]


def test_preferences(spark):
    turns = [(1, "chosen", 0, "user", "hi"), (1, "chosen", 1, "assistant", "hello"), (1, "rejected", 0, "user", "hi"),
             (1, "rejected", 0, "user", "hi"), (1, "rejected", 1, "assistant", None), (2, "chosen", 0, None, "x"),
             (None, "chosen", 0, "user", "x"), (3, "other", 0, "user", "x")]
    got = {r["pair_id"]: r for r in preferences.format_preferences(
        spark.createDataFrame(turns, "pair_id long, side string, turn int, role string, text string")).collect()}
    assert set(got) == {1, 2} and got[1]["prompt_turns"] == 1 and got[2]["rejected_ids"] == []
    trained = [i for i in got[1]["chosen_labels"] if i != preferences.IGNORED]
    assert Tokenizer.from_file(default_vocabulary()).decode(trained, skip_special_tokens=False) == "hello<|endoftext|>"


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for made in (near_duplicates.near_groups(none), repeats.remove_repeats(none), exact_dedup.exact_groups(none),
                 mixing.mix_sources(none), tokens.encode_documents(none, default_vocabulary()),
                 quality.score_documents(none, {"constant": 0.5}), pseudonyms.pseudonymise(none, "k"),
                 embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int"))):
        assert made.count() == 0


def test_crowded_buckets_stay_linear(spark, tmp_path):
    """Copies that resemble one text but not each other are compared with it, not in pairs."""
    pick, base, rows = random.Random(7), words(21, 150), []
    for k in range(400):
        text = list(base)
        for at in pick.sample(range(5, 145), 3):
            text[at] = f"own{k}x{at}"
        rows.append((k, " ".join(text)))
    made = spark.createDataFrame([*rows, (400, " ".join(base))], "doc_id long, text string").repartition(4)
    groups_ = near_duplicates.near_groups(made, 5, 8, 10, str(tmp_path / "n"))
    assert groups_.groupBy("component_id").count().collect() == [(0, 401)]
    compared = sum(spark.read.parquet(str(tmp_path / "n" / t)).count() for t in ("near", "far"))
    # A tenth of all pairs.
    assert compared < 401 * 400 / 2 / 10
