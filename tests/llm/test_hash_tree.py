"""The hash tree against a plain one built in memory."""

from __future__ import annotations

import hashlib

import pytest

from coastharm.llm import hash_tree

SCHEMA = "id long, lang string, hash string, claim string, size string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(hashes: list[str]) -> tuple[str, list[list[str]]]:
    """The top hash, and the other hashes that each leaf is joined with, level by level."""
    others: list[list[str]] = [[] for _ in hashes]
    at = list(range(len(hashes)))
    while len(hashes) > 1:
        for leaf, place in enumerate(at):
            first = place // 8 * 8
            others[leaf].append("".join(h for i, h in enumerate(hashes[first : first + 8], first) if i != place))
        hashes = [digest("".join(hashes[i : i + 8])) for i in range(0, len(hashes), 8)]
        at = [place // 8 for place in at]
    return hashes[0], others


@pytest.mark.parametrize("sizes", [{None: 1}, {None: 3, "": 1, "en": 8, "de": 9}, {"en": 1100, "é": 513, "z": 64, None: 65}])
def test_proofs_match_a_plain_tree(spark, sizes):
    rows = [(i * 7 - 50, lang, digest(f"{lang} {i}"), digest("changed") if i % 5 == 0 else digest(f"{lang} {i}"), "clash") for lang, n in sizes.items() for i in range(n)]
    groups = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([row[2] for row in rows if row[1] == lang]) for lang in groups}
    root, above = plain_tree([trees[lang][0] for lang in groups])
    found = {(r.lang, r.id): r for r in hash_tree.prove(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert len(found) == len(rows)
    for lang in groups:
        top, others = trees[lang]
        for i, steps in enumerate(others):
            row = found[lang, i * 7 - 50]
            assert (row.subroot, row.root) == (top, root)
            assert [step.others for step in row.proof] == steps + above[groups.index(lang)]
            assert (row.folded == root) == (i % 5 != 0)


def test_odd_leaves(spark):
    assert hash_tree.prove(spark.createDataFrame([], SCHEMA)).count() == 0
    same = [(None, "en", digest("a"), digest("a"), None)] * 3 + [(1, "en", digest("b"), digest("b"), None)]
    rows = hash_tree.prove(spark.createDataFrame(same, SCHEMA)).collect()
    assert len(rows) == 4 and {r.root for r in rows} == {r.folded for r in rows} == {digest(digest("a") * 3 + digest("b"))}


def test_fields_are_told_apart(spark):
    rows = spark.createDataFrame([("a", "bc", None), ("ab", "c", None), ("a", "bc", ""), (None, "é", "-")], "x string, y string, z string")
    hashes = [r[0] for r in rows.select(hash_tree.leaf_of(rows.x, rows.y, rows.z)).collect()]
    assert hashes == [digest(t) for t in ("1:a2:bc-", "2:ab1:c-", "1:a2:bc0:", "-2:é1:-")]
