"""Known documents, made up for the test, followed through all stages of the pipeline."""

from __future__ import annotations

import os
import random

import corpus_pipeline
import numpy as np
import pytest

from coastharm.llm import packing
from coastharm.session import local_path, work_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


def prose(rng: random.Random, words: int) -> str:
    vocabulary = ["river", "stone", "market", "evening", "quiet", "letter", "window", "garden", "winter", "road", "music", "bread", "harbour", "summer"]
    return " ".join(rng.choice(vocabulary) + rng.choice(["", "s", "ed"]) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def folder(spark) -> str:
    rng = random.Random(8)
    texts: list[str | None] = [prose(rng, rng.randint(60, 200)) for _ in range(60)]
    texts += [texts[0], texts[1] + " Indeed.", None, "", "too short", "again and again " * 60, prose(rng, 80) + " Write to ann.lee7@mail.test or call 555-123-4567."]
    rows = [(i, text, "en", "web" if i % 3 else "books", len(text or "")) for i, text in enumerate(texts)] + [(5, texts[5], "en", "books", len(texts[5]))]
    path = work_dir(spark, "pipeline-test")
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_documents_reach_the_sequences_whole(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    kept = documents
    by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == documents.columns
        kept = spark.createDataFrame(kept.collect(), documents.schema)
        by_stage.append({r.doc_id for r in kept.collect()})
    good, single, private, mixed = by_stage
    assert not good & {62, 63, 64, 65} and len(good & set(range(60))) > 50
    assert {60, 61} & good and not {60, 61} & single and private == single and mixed <= single
    sequences = corpus_pipeline.STAGES[-1][1](spark, kept, folder).collect()
    encoding = packing.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found = []
    for row in sequences:
        assert len(row.token_ids) == sum(p.length for p in row.pieces) <= 2048
        at = 0
        for piece in row.pieces:
            ids, at = row.token_ids[at : at + piece.length], at + piece.length
            assert piece.piece == piece.start == 0 and ids[-1] == 0
            found.append((piece.doc_id, encoding.decode(ids[:-1])))
    assert sorted(found) == sorted((r.doc_id, r.text) for r in kept.collect())
    assert not [text for _, text in found if "ann.lee7" in text or "555-123" in text]


def test_quality_rules_write_no_copy_of_the_documents(spark, folder):
    work = os.path.dirname(local_path(work_dir(spark, "any")))
    before = set(os.listdir(work))
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.keep_good_text(spark, documents, folder).count() > 50
    assert not [name for name in set(os.listdir(work)) - before if not name.startswith("pyfiles")]


def test_an_empty_table_goes_through(spark, folder):
    docs = spark.createDataFrame([], DOCUMENTS)
    for _, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), stage(spark, docs, folder).schema)
        assert docs.count() == 0


def test_packed_ids_come_back_whole():
    for ids in ([], [0], [65535, 1, 7], [65536, 3]):
        packed = packing.packed_ids(np.array(ids, dtype="<u4"))
        assert packing.plain_ids(packed, len(ids)).tolist() == ids
