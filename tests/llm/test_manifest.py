"""The manifest against a plain reduction of the whole tree. All rows are made up for the test."""

from hashlib import sha256

import pytest

from supplyscope.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, copy string, tree string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def paths(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], int]]]]:
    """Root, and for every node its siblings and place in each run on the way up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k:k + 3] for k in range(0, len(nodes), 3)]
        for way, k in zip(ways, at):
            way.append((runs[k // 3][:k % 3] + runs[k // 3][k % 3 + 1:], k % 3))
        nodes, at = [digest(*run) for run in runs], [k // 3 for k in at]
    return nodes[0], ways


def folded(node: str, way: list[tuple[list[str], int]]) -> str:
    for others, place in way:
        node = digest(*others[:place], node, *others[place:])
    return node


@pytest.mark.parametrize("height", [1, 2, 7])
def test_manifest_equals_plain_reduction(spark, height):
    rows = [(k, None if k % 5 == 0 else "é" if k % 5 == 1 else f"s{k % 11 % 3}", None if k % 4 == 0 else "en", k % 9 or None,
             None if k % 13 == 0 else "" if k % 13 == 1 else f"text {k}\nü", None if k % 2 else f"text {k}\nü", "clash")
            for k in range(300)]
    rows += [(2 ** 60 + 1, "alone", None, None, "x" * 100_000, "x" * 100_000, "clash")]
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources}
    trees = {s: paths([leaf(r, r[4]) for r in members[s]]) for s in sources}
    root, above = paths([trees[s][0] for s in sources])
    want = {}
    for s, end in zip(sources, above):
        for row, way in zip(members[s], trees[s][1]):
            way = way + end
            want[row[0]] = (leaf(row, row[4]), trees[s][0], root, "".join(x for others, _ in way for x in others),
                            folded(leaf(row, row[5]), way))
    made = manifest.manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), "copy", height).collect()
    assert {r["doc_id"]: tuple(r[c].hex() for c in ("leaf", "subroot", "root", "siblings", "folded")) for r in made} == want
    assert all((r["folded"] == r["root"]) == (rows[min(r["doc_id"], 300)][4] == rows[min(r["doc_id"], 300)][5]) for r in made)
    assert all(manifest.fold(r["leaf"], r["siblings"], r["steps"]) == r["root"] for r in made)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(1, "a", None, None, "x", None, "")] * 2 + [(None, "a", None, None, t, None, "") for t in "yz"]
    made = manifest.manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(made) == 4 and sorted(r["doc_id"] or 0 for r in made) == [0, 0, 1, 1]
    assert {r["root"] for r in made} == {r["folded"] for r in made}
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
