"""Quality rules: fixed counts for each document and a learned likeness to trusted text."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 10_000
#: Trusted documents learned from, at most.
TRUSTED = 20_000
#: Least mean log-likelihood ratio of a kept document, in nats for each word.
LEAST_RATIO = -0.25
#: Occurrences by which an n-gram's two frequencies are drawn together.
PRIOR = 20.0
#: Log-likelihood ratios are whole numbers of this part of a nat, so that sums are exact.
NAT = 1_000_000

WORD = r"[^\x20\x09-\x0D]+"


def _shifted(values: str, by: int) -> Column:
    return F.slice(values, by + 1, F.greatest(F.size(values) - by, F.lit(0)))


def _paired(left: str, right: str, by: int) -> Column:
    """A hash of each element of ``left`` and the element ``by`` places on in ``right``."""
    return F.slice(F.zip_with(left, _shifted(right, by), lambda a, b: F.xxhash64(a, b)), 1, F.greatest(F.size(right) - by, F.lit(0)))


def with_words(documents: DataFrame) -> DataFrame:
    """Add words, hashes (of words) and pairs (hashes of two consecutive words)."""
    return (
        documents.withColumn("words", F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0)))
        .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("pairs", _paired("hashes", "hashes", 1))
    )


def trusted_ratios(documents: DataFrame, labels: DataFrame, buckets: int = BUCKETS, trusted: int = TRUSTED) -> list[int]:
    """Log-likelihood ratio of each bucket of hashed n-grams, trusted text against all text.

    One- and two-word n-grams of all documents make the raw distribution.  Those
    of documents that ``labels`` call good make the trusted one; at most
    ``trusted`` of them are used, chosen by a hash of their ids, so that the list
    of ids is small enough to send to every task.  Without any, all ratios are 0.
    """
    chosen = (
        labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(trusted)
    )
    flagged = documents.select("doc_id", "text").join(F.broadcast(chosen.withColumn("good", F.lit(1))), "doc_id", "left")
    grams = with_words(flagged).select("good", F.explode(F.concat("hashes", "pairs")).alias("gram"))
    counts = (
        grams.groupBy(F.pmod("gram", F.lit(buckets)).alias("bucket"))
        .agg(F.count("*").alias("raw"), F.count("good").alias("good"))
        .collect()
    )
    share = sum(r["good"] for r in counts) / max(1, sum(r["raw"] for r in counts))
    ratios = [0] * buckets
    for r in counts if share else []:
        ratios[r["bucket"]] = round(NAT * math.log((r["good"] + PRIOR) / (r["raw"] * share + PRIOR)))
    return ratios


def rule_counts(documents: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to documents with words.

    Repeats are found inside each row: the hashes of all five-word windows are
    sorted with their places, and windows with an equal neighbour are repeats.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    step = lambda place, i: F.least(F.lit(5), F.coalesce(F.get("repeats", i + 1) - place, F.lit(5)))
    same = lambda x, i: (F.get("ordered", i - 1)["window"] == x["window"]) | (F.get("ordered", i + 1)["window"] == x["window"])
    return (
        documents.withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.char_length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"))
        .withColumn("lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("fours", _paired("pairs", "pairs", 2))
        .withColumn("windows", _paired("fours", "hashes", 4))
        .withColumn(
            "ordered",
            F.when(
                F.size(F.array_distinct("windows")) < F.size("windows"),
                F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("window"), i.alias("place")))),
            ),
        )
        .withColumn("repeats", F.sort_array(F.transform(F.filter("ordered", same), lambda x: x["place"])))
        .withColumn(
            "n_repeat_words",
            F.coalesce(F.aggregate(F.transform("repeats", step), F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0)).cast("long"),
        )
        .drop("lines", "fours", "windows", "ordered", "repeats")
    )


def judge(documents: DataFrame, labels: DataFrame, least_ratio: float = LEAST_RATIO, rows: bool = False) -> DataFrame:
    """Judge every document by fixed rules and by its likeness to trusted text.

    Returns doc_id, the counts of ``rule_counts``, base_failed, log_ratio (the
    mean log-likelihood ratio of its n-grams for each word) and kept.  A document
    fails the fixed rules with fewer than ten words, or when over a fifth of them
    lie in repeated five-word windows; so NULL and empty texts are not kept.
    ``labels`` has doc_id and quality.  Every document is judged by the same
    threshold, and repeated rows get the same verdict.  With ``rows``, the whole
    row of ``documents`` is added as a struct of that name.
    """
    table = F.split(F.lit(",".join(map(str, trusted_ratios(documents, labels)))), ",").cast("array<bigint>")
    total = lambda grams: F.aggregate(
        grams, F.lit(0).cast("long"), lambda a, gram: a + F.get(table, F.pmod(gram, F.lit(BUCKETS)).cast("int"))
    )
    return (
        rule_counts(with_words(documents.select("doc_id", "text", *[F.struct("*").alias("row")] * rows)))
        .withColumn("log_ratio", (total("hashes") + total("pairs")) / NAT / F.greatest("n_words", F.lit(1)))
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= least_ratio))
        .drop("text", "words", "hashes", "pairs")
    )


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns.

    A kept row is unfolded from a list of one and any other from none.  With a
    filter, Spark would work out the whole chain of counts again inside it, unless
    a copy of all documents were written first.
    """
    judged = judge(documents, labels, rows=True)
    return judged.select(F.explode(F.when(F.col("kept"), F.array("row"))).alias("row")).select("row.*")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict for all documents."""
    judged = judge(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio"
    )
