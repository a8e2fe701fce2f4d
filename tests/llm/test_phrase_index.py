"""The phrase index against a plain search of every window. All texts are made up for the test."""

import random
import re

import pytest

from supplyscope.llm import phrase_index


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts() -> tuple[list[tuple], list[tuple]]:
    pick = random.Random(5)
    made = [" ".join(pick.choices(["a", "b", "É", "éa", "w1", "common", "x" * 9], k=pick.randint(4, 25))) for _ in range(12)]
    items = [(k, t) for k, t in enumerate(made)] + [(3, "other text of item three"), (None, "no id here"), (90, None), (91, " ,.- "),
                                                    (92, "ab " * 30), (93, "single"), (94, made[0])]
    docs = [(k, " ".join(pick.choices(made + ["common", "b a", "No-ID, here!"], k=3)).upper() if k % 3 else
             " ".join(pick.choices(made[pick.randrange(12)].split(), k=40))) for k in range(60)]
    docs += [(70, "ab " * 400), (71, None), (72, ""), (73, "?"), (73, "x single"), (None, made[1]), (74, made[2]), (74, made[2]),
             (75, "SINGLE " + "filler " * 20_000 + made[3])]
    return [(*d, "clash") for d in docs], items


@pytest.mark.parametrize("length", [1, 2, 10])
def test_contamination(spark, texts, length):
    docs, items = texts
    windows = {}
    for item, text in items:
        found = words(text)
        for k in range(max(1, len(found) - length + 1) if found else 0):
            windows.setdefault(tuple(found[k:k + length]), set()).add(item)
    want = []
    for doc, text, _ in docs:
        found, hit, shared = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(found) - size + 1):
                if owners := windows.get(tuple(found[k:k + size])):
                    hit |= set(range(k, k + size))
                    shared |= {str(o) for o in owners if o is not None}
        want.append((doc, len(found), len(hit), sorted(shared)))
    got = phrase_index.contamination(spark.createDataFrame(docs, "doc_id long, text string, item_id string").repartition(3),
                                     spark.createDataFrame(items, "item_id long, text string"), length)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_proximity(spark, texts, tmp_path):
    docs = [(1, "red cat and a blue dog"), (2, "dog cat"), (3, "cat " + "x " * 9 + "dog"), (4, "dog dog")]
    phrases = phrase_index.windows_of(spark.createDataFrame([(1, "cat dog")], "item_id long, text string"))
    index = phrase_index.build_index(spark.createDataFrame(docs, "doc_id long, text string"), str(tmp_path / "all"))
    near = phrase_index.proximity_matches(index, phrases, 4).join(phrase_index.documents_of(index), "doc")
    assert sorted((r["doc_id"], r["at"]) for r in near.collect()) == [(1, 1), (2, 1)]


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "a b")], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert phrase_index.contamination(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in phrase_index.contamination(docs, items.limit(0)).collect()] == [(1, 2, 0, [])]
