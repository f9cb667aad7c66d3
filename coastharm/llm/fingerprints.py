"""Spot signatures: fingerprints from the content words that follow common words."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coastharm.llm.text_arrays import LOWER, PLAIN_WORD, blocks, mix, span_hashes, word_bounds
from coastharm.session import ship_package

#: Common words of English, German, French and Spanish; each occurrence starts a chain.
COMMON_WORDS = (
    "a an and are as at be by for from has in is it of on or that the this to was were which with "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec ces dans est et la le les pas pour qui sur un une "
    "como con de del el en las los no para por que se su y"
)
#: Content words in a chain.
CHAIN = 2


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = LOWER[data]
    starts, ends, rows = word_bounds(data, offsets, PLAIN_WORD)
    return span_hashes(data, starts, ends), rows, np.cumsum(data == 10)[starts] if len(starts) else starts


_, _offsets, _data = next(blocks(pa.array([COMMON_WORDS])))
_COMMON = np.unique(word_hashes(_data, _offsets)[0])


def signatures(texts: pa.Array) -> list[np.ndarray]:
    """Each text's different spot signatures, in order.

    A chain holds the next content words after a common word, or from the start
    of a line, so that every text with words has one.  Chains end with the text.
    """
    out: list[np.ndarray] = []
    for _, offsets, data in blocks(texts):
        words, rows, lines = word_hashes(data, offsets)
        common = np.isin(words, _COMMON)
        content = np.flatnonzero(~common)
        opens = np.ones(len(words), dtype=bool)
        opens[1:] = (rows[1:] != rows[:-1]) | (lines[1:] != lines[:-1])
        spots = np.flatnonzero(common | opens)
        chains = np.where(common[spots], words[spots], np.uint64(0))
        follow = np.searchsorted(content, spots)
        for i in range(CHAIN):
            at = np.minimum(follow + i, max(0, len(content) - 1))
            inside = (follow + i < len(content)) & (rows[content[at]] == rows[spots]) if len(content) else np.zeros(len(spots), bool)
            chains = mix(chains * np.uint64(31) + (np.where(inside, words[content[at]], np.uint64(1)) if len(content) else np.uint64(1)))
        bounds = np.searchsorted(rows[spots], np.arange(len(offsets)))
        short = (chains >> np.uint64(32)).astype(">u4")
        out += [np.unique(short[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two signature sets; empty sets are alike."""
    if not len(a) and not len(b):
        return 1.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def written_out(signature: np.ndarray) -> str:
    return base64.b64encode(signature.tobytes()).decode()


def with_successors(documents: DataFrame) -> DataFrame:
    """Rows of (part, follower, doc_id, text) in which each document is next to its successor.

    Documents are cut into parts by ranges of doc_id.  The first document of each
    range also stands at the end of the one before, as ``follower``; that of the
    first range at the end of the last.
    """
    spark = documents.sparkSession
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = [i / parts for i in range(parts)]
    bounds = documents.select(F.percentile_approx("doc_id", places).alias("bounds"), F.min("doc_id").alias("least")).first()
    edges = np.array(sorted({bounds["least"], *(bounds["bounds"] or [])} - {None}), dtype=np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            part = np.searchsorted(edges, ids, "right") - 1
            first = np.flatnonzero(edges[part] == ids)
            rows = np.concatenate([np.arange(len(ids)), first])
            follower = np.arange(len(rows)) >= len(ids)
            part = np.where(follower, (part[rows] - 1) % len(edges), part[rows]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(follower), batch["doc_id"].take(rows), batch["text"].take(rows)],
                ["part", "follower", "doc_id", "text"],
            )

    dealt = documents.select("doc_id", "text").mapInArrow(deal, "part int, follower boolean, doc_id long, text string")
    return dealt.repartition("part").sortWithinPartitions("part", "follower", "doc_id")


def compare_with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each text, its edited text and its successor, and compare them."""
    waiting: list[tuple] = []
    for batch in batches:
        for chunk in range(0, len(batch), 256):
            rows = waiting + list(zip(*(c.to_pylist() for c in batch.slice(chunk, 256).columns), strict=True))
            waiting = rows[-1:]
            texts = [row[3] or "" for row in rows]
            edited = [a[: len(a) - len(a) // 4] + b[: len(a) // 4] for a, b in zip(texts, texts[1:], strict=False)]
            own, changed = signatures(pa.array(texts, pa.string())), signatures(pa.array(edited, pa.string()))
            out = [
                (
                    rows[i][2],
                    len(texts[i]),
                    hashlib.sha256(edited[i].encode()).hexdigest(),
                    written_out(own[i]),
                    written_out(changed[i]),
                    likeness(own[i], changed[i]),
                    likeness(own[i], own[i + 1]),
                )
                for i in range(len(edited))
                if not rows[i][1]
            ]
            if out:
                names = ("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
                yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*out, strict=True), strict=True)))


def fingerprint_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and one edited version of it, and tell how alike they are.

    The edited text ends with the beginning of the next document's, by doc_id, in
    place of its own last quarter.  doc_id is unique; rows without one are left
    out.  NULL texts are empty and have an empty fingerprint; equal texts have
    equal ones.
    """
    ship_package(documents.sparkSession)
    kinds = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_successors(documents.where("doc_id is not null")).mapInArrow(compare_with_next, kinds)


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprint_with_edits(spark.read.parquet(f"{folder}/documents.parquet"))
