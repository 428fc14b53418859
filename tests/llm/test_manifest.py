"""The Merkle manifest against a plain one, on rows that the tests build."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from rentscope.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, place int, bits string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    texts = [None if v is None else str(v) for v in row[:5]]
    return digest(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def climb(nodes):
    """The top of a list of nodes, and for each the digests before and after it on every level."""
    steps = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        for k, at in enumerate(places):
            run = nodes[at // 16 * 16 : at // 16 * 16 + 16]
            steps[k].append(("".join(run[: at % 16]), "".join(run[at % 16 + 1 :])))
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        places = [at // 16 for at in places]
    return nodes[0], steps


def expected(rows, changed):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        trees.setdefault(row[1], []).append(row)
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    tops = {name: climb([leaf(r) for r in trees[name]]) for name in names}
    root, upper = climb([tops[n][0] for n in names])
    now = {r[0]: leaf(r) for r in changed}
    out = {}
    for name, above in zip(names, upper):
        for row, steps in zip(trees[name], tops[name][1]):
            folded = now[row[0]]
            for left, right in steps + above:
                folded = digest(left, folded, right)
            proof = digest(*(a + b for a, b in steps + above))
            out[row[0]] = (leaf(row), tops[name][0], root, proof, folded, folded == root)
    return out


def made_up(sizes):
    """Rows of sources with so many documents each, ids dealt out among them and far apart."""
    rows = [(None, "a", None, None, "no id", "x", 1, "y")]
    for k, (source, size) in enumerate(sizes.items()):
        ids = [(i * 37 + k) * (40_000 if i % 5 else 1) - 99 + k * 10**12 for i in range(size)]
        rows += [(i, source, ["en", None][i % 2], i % 7, [f"Text {i} é", "", None][i % 3], "x", 1, "y") for i in ids]
    return rows


@pytest.mark.parametrize("sizes", [
    {"a": 300, None: 17, "": 16, "é": 1, "B": 33, **{f"s{i}": 1 for i in range(15)}}, {"only": 1}, {"a": 17},
])
def test_manifest_matches_a_plain_one(spark, monkeypatch, sizes):
    monkeypatch.setattr(manifest, "DIRECTORY_ROWS", 32)
    rows = made_up(sizes)[len(sizes) == 1 :]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 4 == 0, F.lower("text")).otherwise(F.col("text")))
    want = expected(rows, [tuple(r) for r in changed.collect()])
    found = manifest.audited(changed, manifest.manifest(docs)).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == want


def test_repeated_new_and_no_rows(spark):
    rows = made_up({"a": 20})[1:]
    docs = spark.createDataFrame([*rows, rows[3], (*rows[5][:4], "another text", "", 0, "")], SCHEMA)
    known = manifest.manifest(docs)
    new = spark.createDataFrame([(5, "a", "en", 1, "new", "", 0, ""), (5, "other", "en", 1, "new", "", 0, "")], SCHEMA)
    found = manifest.audited(docs.unionByName(new), known).collect()
    assert len(found) == 24 and sum(not r["verified"] for r in found) == 3
    assert [r["leaf"] for r in found if r["doc_id"] == 5] == [None, None]
    empty = docs.where("false")
    assert manifest.manifest(empty).root is None
    assert manifest.audited(empty, manifest.manifest(empty)).count() == 0
    assert not any(r["verified"] for r in manifest.audited(docs, manifest.manifest(empty)).collect())
