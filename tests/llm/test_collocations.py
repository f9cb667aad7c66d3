"""Collocations against plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from coastharm.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, many string"


def plain_collocations(rows: list[tuple], least: int, most: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    totals: Counter = Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, of in counts.items():
        frequent = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        inside: dict = {}
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i : i + n]] = max(inside.get(p[i : i + n], 0), a)
        scored = []
        for p, a in frequent.items():
            score, _, left, right = min((2_000_000 * a // (of[p[:k]] + of[p[k:]]), k, of[p[:k]], of[p[k:]]) for k in range(1, len(p)))
            if 100 * inside.get(p, 0) < 80 * a:
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def made_up_rows() -> list[tuple]:
    rng = random.Random(4)
    words = ["der", "Zug", "fährt", "nach", "Ulm", "x", " y", "über"]
    rows: list[tuple] = [(1, None, "de", None, None), (2, "", None, None, None), (3, " \t.,\n", "de", None, None), (4, "x " * 4000, "de", None, None)]
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(rng.randint(1, 40)))
        rows.append((i + 10, text + rng.choice(["", "New York City is New York.", "in the long run", "IN THE LONG RUN"]), rng.choice(["de", "en", None, "und"]), "clash", None))
    return rows + rows[50:60]


def test_collocations_match_plain_counts(spark):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for least, most in ((30, 2000), (5, 7)):
        found = sorted(tuple(r) for r in collocations.collocations(table, least, most).collect())
        assert found == plain_collocations(rows, least, most) and len(found) > 20
    assert collocations.collocations(table.limit(0)).count() == 0


def test_equal_fingerprints_are_told_apart(monkeypatch):
    """Fingerprints made to collide on purpose: phrases are still counted by their words."""
    monkeypatch.setattr(collocations, "mix", lambda x: x & np.uint64(3))
    text = "a b a c a b b c, a b"
    batch = pa.RecordBatch.from_pydict({"text": [text], "lang": ["en"]})
    marks = np.full(collocations.MARKS // 8, 255, np.uint8)
    counts: Counter = Counter()
    for words in collocations.word_blocks(batch):
        for rows in collocations.phrase_rows(words, batch["lang"], marks):
            for row in rows.to_pylist():
                counts[row["phrase"]] += row["many"]
    expected: Counter = Counter()
    for piece in text.split(", "):
        words = piece.split()
        expected.update(" ".join(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    assert counts == expected
