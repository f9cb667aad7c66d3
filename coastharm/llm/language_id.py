"""Language identification with naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coastharm.llm.ranking import order_cell
from coastharm.llm.text_arrays import blocks, span_hashes
from coastharm.session import ship_package

BUCKETS = 1 << 14
GRAM_LENGTHS = (2, 3)
#: Documents learned from in each language, about.
PER_LANGUAGE = 20_000
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray  # one for each language
    log_likelihood: np.ndarray  # languages x buckets


def gram_buckets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all ``n``-character strings in a block, and where each row's ones begin."""
    chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    row_chars = np.searchsorted(chars, offsets)
    count = max(0, len(chars) - n)
    inside = np.ones(count, dtype=bool)
    for back in range(1, n):  # not those that run on into the next row
        over = row_chars[1:] - back
        inside[over[(over >= 0) & (over < count)]] = False
    first = np.flatnonzero(inside)
    hashes = span_hashes(data, chars[first], chars[first + n])
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(first, row_chars)


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch["lang"].to_pylist()
        for first, offsets, data in blocks(pc.utf8_lower(batch["text"])):
            for n in GRAM_LENGTHS:
                buckets, starts = gram_buckets(data, offsets, n)
                for i in range(len(offsets) - 1):
                    total = counts.setdefault(languages[first + i], np.zeros(BUCKETS, np.int64))
                    total += np.bincount(buckets[starts[i] : starts[i + 1]], minlength=BUCKETS)
    for language, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"lang": [language] * len(used), "bucket": used, "n": total[used]})


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``per_language`` texts in each language of ``labelled`` (doc_id, text, lang).

    Rows without text or language are skipped.  The sample is chosen by a hash of
    the ids, so it is the same each time.  Tasks count n-grams, and only the
    summed counts, one row for each language and bucket, come to the driver.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    shares = F.lit(0.0)
    for language in languages:
        shares = F.when(F.col("lang") == language, per_language / sizes[language]).otherwise(shares)
    sample = labelled.where(order_cell(F.xxhash64("doc_id"), 1 << 20) / 2.0**20 <= shares).select("text", "lang")
    counts = sample.mapInArrow(count_grams, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    grams = np.ones((len(languages), BUCKETS))
    for r in counts.toLocalIterator():
        grams[languages.index(r["lang"]), r["bucket"]] += r["n"]
    rows = np.array([sizes[x] for x in languages], dtype=float)
    return LanguageModel(languages, np.log(rows / max(1.0, rows.sum())), np.log(grams / grams.sum(axis=1, keepdims=True)))


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The most likely language of every whole text, and its probability.

    Returns doc_id, lang_pred and score.  A NULL text, one without a letter, and
    any text when no language was learned get ``und`` and score 0.  Equally
    likely languages go by name.
    """
    ship_package(documents.sparkSession)
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            lettered = pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False).to_numpy(zero_copy_only=False)
            scores = np.tile(model.log_prior, (len(batch), 1))
            for first, offsets, data in blocks(pc.utf8_lower(batch["text"])):
                for n in GRAM_LENGTHS:
                    buckets, starts = gram_buckets(data, offsets, n)
                    for j, table in enumerate(model.log_likelihood):
                        sums = np.concatenate([[0.0], np.cumsum(table[buckets])])
                        scores[first : first + len(offsets) - 1, j] += sums[starts[1:]] - sums[starts[:-1]]
            if model.languages:
                best = scores.argmax(axis=1)
                chance = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
                found = np.array(model.languages, dtype=object)[best]
            else:
                lettered = np.zeros(len(batch), dtype=bool)
                found, chance = np.full(len(batch), UNKNOWN, dtype=object), np.zeros(len(batch))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pa.array(np.where(lettered, found, UNKNOWN), pa.string()),
                    "score": np.where(lettered, chance, 0.0),
                }
            )

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def identified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of all documents, a fifth of which are held out from learning."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(documents.where(~held_out))
    return predict(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
