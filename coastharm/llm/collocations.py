"""Mine collocations: phrases whose words stand together more often than apart.

Counting every phrase by its words would shuffle the corpus several times over.
Phrases are counted by fingerprints instead, shorter ones first: a phrase can only
be frequent where the two shorter ones in it are.  Only the places of frequent
fingerprints are then read from the text, compared word by word, and counted by
what they say, so phrases that share a fingerprint never add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coastharm.llm.tables import written
from coastharm.llm.text_arrays import LOWER, blocks, gram_hashes, mix, span_hashes, word_bounds
from coastharm.session import ship_package

#: Words in the longest phrase.
LONGEST = 4
#: Bytes that end a piece of text; no phrase reaches across them.
PIECE_END = np.zeros(256, dtype=bool)
PIECE_END[list(b".,;:!?\n\x0b\x0c\r")] = True
#: Bytes inside words.
WORD = ~PIECE_END
WORD[list(b" \t")] = False

#: Bits of a fingerprint.  More make more to shuffle, fewer let more phrases share one.
FINGERPRINT = 40
#: Bits that tell which fingerprints are frequent: 16 MB for any corpus.  A bit that
#: two fingerprints share costs some counting and changes no result.
MARKS = 1 << 27
PART = 1 << 15
#: Fingerprints that a task adds up before it passes them on.
HELD = 1 << 22


@dataclass
class Words:
    """The words of a block of documents laid end to end."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    pieces: np.ndarray  # a number for the piece of text that each word is in
    rows: np.ndarray  # the document of each word, as its place in the batch
    langs: np.ndarray  # a number for the document's language, for each word
    seeds: np.ndarray  # a hash of that language

    def phrases(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of all phrases of ``n`` words, and each one's first word.  Languages have their own."""
        hashes, first = gram_hashes(self.hashes, self.pieces, n)
        return mix(hashes + self.seeds[first]) >> np.uint64(64 - FINGERPRINT), first

    def text_of(self, chosen: np.ndarray) -> pa.Array:
        """The chosen words as text."""
        sizes = (self.ends - self.starts)[chosen]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(offsets[-1]) + np.repeat(self.starts[chosen] - offsets[:-1], sizes)
        return pa.StringArray.from_buffers(len(chosen), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.data[at]))

    def same_bytes(self, others: np.ndarray) -> np.ndarray:
        """Whether each word is spelled as the word at ``others``."""
        sizes = self.ends - self.starts
        same = sizes == sizes[others]
        words = np.flatnonzero(same)
        offsets = np.cumsum(sizes[words]) - sizes[words]
        own = np.arange(sizes[words].sum()) + np.repeat(self.starts[words] - offsets, sizes[words])
        equal = self.data[own] == self.data[own + np.repeat(self.starts[others[words]] - self.starts[words], sizes[words])]
        same[words] = np.logical_and.reduceat(equal, offsets) if len(words) else True
        return same


def word_blocks(batch: pa.RecordBatch) -> Iterator[Words]:
    known = batch["lang"].dictionary_encode()
    langs = known.indices.to_numpy()
    seeds = np.concatenate([np.zeros(0, np.uint64), *(span_hashes(data, offsets[:-1], offsets[1:]) for _, offsets, data in blocks(known.dictionary))])
    for first, offsets, data in blocks(batch["text"]):
        data = LOWER[data]
        starts, ends, rows = word_bounds(data, offsets, WORD)
        if len(starts):
            pieces = np.cumsum(PIECE_END[data])[starts] + rows
            yield Words(data, starts, ends, span_hashes(data, starts, ends), pieces, first + rows, langs[first + rows], seeds[langs[first + rows]])


def marked(marks: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """Whether the bits of fingerprints are set."""
    place = phrases & np.uint64(MARKS - 1)
    return (marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def frequent_starts(words: Words, marks: np.ndarray, n: int) -> np.ndarray:
    """Whether a frequent phrase of ``n`` words begins at each word."""
    phrases, first = words.phrases(n)
    frequent = np.zeros(len(words.hashes) + 1, dtype=bool)
    frequent[first] = marked(marks, phrases)
    return frequent


def candidates(words: Words, n: int, marks: np.ndarray | None) -> Iterator[np.ndarray]:
    """Fingerprints of the phrases of ``n`` words that may be frequent, as both shorter ones in them are.

    With those of three words come the words of frequent pairs: other words are
    part of no phrase, and their counts are not needed later.
    """
    phrases, first = words.phrases(n)
    if marks is None:
        yield phrases
        return
    shorter = frequent_starts(words, marks, n - 1)
    yield phrases[shorter[first] & shorter[first + 1]]
    if n == 3:
        single, at = words.phrases(1)
        yield single[shorter[at] | shorter[at - 1]]


def fingerprints(n: int, marks: Broadcast | None):
    """How often each candidate of ``n`` words occurs in part of the corpus: phrase and many."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def added() -> pa.RecordBatch:
            phrases, many = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_pydict({"phrase": phrases.view(np.int64), "many": many})

        for batch in batches:
            for words in word_blocks(batch):
                held += candidates(words, n, marks.value if marks else None)
                if sum(map(len, held)) >= HELD:
                    yield added()
        if held:
            yield added()

    return run


def marks_of(frequent: DataFrame) -> np.ndarray:
    """One bit for each frequent fingerprint, gathered as bitmaps of fixed total size."""
    place = F.col("phrase").bitwiseAND(MARKS - 1)
    parts = frequent.groupBy(F.shiftright(place, 15).alias("part")).agg(F.bitmap_construct_agg(place.bitwiseAND(PART - 1)).alias("bits"))
    marks = np.zeros((MARKS // PART, PART // 8), np.uint8)
    for row in parts.toLocalIterator():
        marks[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return marks.ravel()


def phrase_rows(words: Words, langs: pa.Array, marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The frequent phrases of a block: lang, phrase and many.

    Of all places with one fingerprint, the first stands for those that have the
    same words; a place with other words makes a row of its own.
    """
    _, first_seen, same_hash = np.unique(words.hashes, return_index=True, return_inverse=True)
    spelled = words.same_bytes(first_seen[same_hash])
    for n in range(1, LONGEST + 1):
        phrases, first = words.phrases(n)
        kept = marked(marks, phrases)
        phrases, first = phrases[kept], first[kept]
        _, shown, group = np.unique(phrases, return_index=True, return_inverse=True)
        shown = first[shown]
        alike = words.langs[first] == words.langs[shown[group]]
        for i in range(n):
            own, other = first + i, shown[group] + i
            alike &= spelled[own] & spelled[other] & (words.hashes[own] == words.hashes[other])
        # The place that stands for the others counts itself, however its words compare.
        alike |= first == shown[group]
        places = np.concatenate([shown, first[~alike]])
        many = np.concatenate([np.bincount(group[alike], minlength=len(shown)), np.ones(int((~alike).sum()), np.int64)])
        text = [words.text_of(places + i) for i in range(n)]
        joined = pc.binary_join_element_wise(*text, " ") if n > 1 else text[0]
        yield pa.RecordBatch.from_pydict({"lang": langs.take(pa.array(words.rows[places])), "phrase": joined, "many": many})


def read_phrases(marks: Broadcast):
    """Frequent phrases as text, and a phrase without words that counts the words of each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch):
                yield from phrase_rows(words, batch["lang"], marks.value)
                rows, many = np.unique(words.rows, return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": batch["lang"].take(pa.array(rows)), "phrase": [""] * len(rows), "many": many})

    return run


def frequent_phrases(documents: DataFrame, least: int) -> DataFrame:
    """lang, phrase, many and length of all phrases that occur ``least`` times or more.

    Each language also has a row with length 0, whose ``many`` is its number of words.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))

    marks = None
    for n in range(2, LONGEST + 1):
        counted = texts.mapInArrow(fingerprints(n, marks), "phrase long, many long")
        found = marks_of(counted.groupBy("phrase").agg(F.sum("many").alias("many")).where(F.col("many") >= least))
        marks = spark.sparkContext.broadcast(found | marks.value if marks else found)
    read = texts.mapInArrow(read_phrases(marks), "lang string, phrase string, many long")
    added = read.groupBy("lang", "phrase").agg(F.sum("many").alias("many")).where((F.col("many") >= least) | (F.col("phrase") == ""))
    return added.withColumn("length", F.when(F.col("phrase") != "", F.size(F.split("phrase", " "))).otherwise(0))


def weakest_cuts(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more with the cut that scores lowest: l, r and score."""
    words, at = F.split("phrase", " "), F.col("at")
    cuts = phrases.where("length > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("at"))
    part = lambda begin, size: F.array_join(F.slice(words, begin, size), " ")
    count_of = lambda name, value: phrases.select("lang", F.col("phrase").alias(name), F.col("many").alias(value))
    scored = (
        cuts.withColumn("left", part(F.lit(1), at))
        .withColumn("right", part(at + 1, F.col("length") - at))
        .join(count_of("left", "l"), ["lang", "left"])
        .join(count_of("right", "r"), ["lang", "right"])
        .withColumn("score", F.expr("cast(many as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)"))
    )
    lowest = F.min(F.struct("score", "at", "l", "r")).alias("cut")
    return scored.groupBy("lang", "phrase", "length", "many").agg(lowest).select("lang", "phrase", "length", "many", "cut.l", "cut.r", "cut.score")


def most_inside(phrases: DataFrame) -> DataFrame:
    """lang, phrase and ``inside``: how often the most frequent longer phrase that holds it occurs."""
    words, size = F.split("phrase", " "), F.col("length")
    spans = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.slice(words, i, n))))
    held = phrases.where("length > 2").select("lang", F.explode(F.array_distinct(spans)).alias("words"), "many")
    return held.groupBy("lang", F.array_join("words", " ").alias("phrase")).agg(F.max("many").alias("inside"))


def collocations(documents: DataFrame, least: int = 30, most: int = 2000, covered: int = 80) -> DataFrame:
    """Each language's strongest phrases of two to four words.

    Texts are compared without regard to A-Z case and cut into pieces at
    punctuation and line ends.  A phrase that occurs ``a`` times is cut in two at
    its weakest place; with parts that occur ``l`` and ``r`` times it scores
    2,000,000 * a / (l + r), rounded down.  Phrases that mostly occur inside one
    longer phrase, in ``covered`` of 100 cases, are left out.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score
    for the first ``most`` of each language.  A NULL lang is ``und``; NULL and
    empty texts have no words, repeated rows count each, and an empty table gives
    an empty result.
    """
    phrases = written(frequent_phrases(documents, least), "phrases")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("many"), "phrase")
    words = phrases.where("length = 0").select("lang", F.col("many").alias("n"))
    return (
        weakest_cuts(phrases)
        .join(most_inside(phrases), ["lang", "phrase"], "left")
        .where(F.coalesce(100 * F.col("inside") < covered * F.col("many"), F.lit(True)))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= most)
        .join(words, "lang")
        .select("lang", "rank", "phrase", F.col("many").alias("a"), "l", "r", "n", "score")
    )


def mined_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
