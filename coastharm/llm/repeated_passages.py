"""Remove passages that an earlier document already has, with suffix order.

A document's byte goes when it lies in a string of ``LENGTH`` bytes that also
starts in an earlier document.  Most suffixes of a corpus have no such match, so
they are not sorted: every string of that length holds a sampled key, its least
window hash, and equal strings hold the same one.  Only suffixes whose key occurs
in several documents are sent, grouped by key, to be put in suffix order, where the
previous and next suffixes of smaller documents give each one's longest earlier match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coastharm.llm.shared_keys import VERY_MANY, shared_keys
from coastharm.llm.tables import written
from coastharm.llm.text_arrays import blocks, mix, span_hashes, window_hashes
from coastharm.session import ship_package

LENGTH = 50
#: Suffixes compared at once.
MATCHED = 1 << 16
#: Text for each group of keys that is counted, and of suffixes that is sorted, in one go.
COUNTED_BYTES, SORTED_BYTES = 1 << 25, 1 << 21
#: Bytes hashed for a key.
KEY_BYTES = 24


def least_hashes(data: np.ndarray) -> np.ndarray:
    """For the string of ``LENGTH`` bytes at each place, its least key hash."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64)
    least, covered, wanted = window_hashes(data, KEY_BYTES), 1, LENGTH - KEY_BYTES + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least


def key_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one key: first place, number, row and key.

    Only strings that lie within one row count.
    """
    keys = least_hashes(data)
    inside = np.ones(len(keys), dtype=bool)
    for bound in offsets[1:-1].tolist():
        inside[max(bound - LENGTH + 1, 0) : bound] = False
    changed = keys[1:] != keys[:-1]
    first, last = inside.copy(), inside.copy()
    first[1:] &= changed | ~inside[:-1]
    last[:-1] &= changed | ~inside[1:]
    begins = np.flatnonzero(first)
    return begins, np.flatnonzero(last) - begins + 1, np.searchsorted(offsets, begins, "right") - 1, keys[begins]


def binary_lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(), len(starts) - 1, [None, pa.py_buffer((starts * 8).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))]
    )


def sampled_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's different keys."""
    for batch in batches:
        ids, lists = [], []
        for first, offsets, data in blocks(batch["text"]):
            _, _, rows, keys = key_runs(data, offsets)
            order = np.lexsort((keys, rows))
            keys, rows = keys[order], rows[order]
            new = np.ones(len(keys), dtype=bool)
            new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
            ids.append(batch["doc_id"][first : first + len(offsets) - 1])
            lists.append(binary_lists(keys[new], np.searchsorted(rows[new], np.arange(len(offsets)))))
        if ids:
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(lists)], ["doc_id", "keys"])


def in_later_documents(strings: np.ndarray, hashes: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Whether the first string with an equal hash is the same and belongs to a smaller document."""
    order = np.lexsort((documents, hashes))
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.diff(hashes[order]) != 0
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.empty(len(order), dtype=bool)
    later[order] = (documents[order] > documents[first]) & (strings[order] == strings[first])
    return later


def string_runs(documents: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First entry and length of each run of neighbouring strings in one document."""
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (documents[1:] != documents[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(starts)))


def passage_rows(part: np.ndarray, documents: np.ndarray, starts: np.ndarray, many: np.ndarray, passages: list | None) -> pa.RecordBatch:
    passages = pa.array(passages, pa.binary()) if passages is not None else pa.nulls(len(starts), pa.binary())
    columns = [pa.array(part, pa.int32()), pa.array(documents, pa.int64()), pa.array(starts, pa.int32()), pa.array(many, pa.int32()), passages]
    return pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "start", "many", "passage"])


def candidate_passages(parts: int):
    """Runs of neighbouring strings with one shared key: part, doc_id, start, many and passage.

    Strings with a very common key go one by one, to a part by their own hash, so
    that a passage found everywhere is not gathered in one place.  Of equal ones in
    a batch of documents only the earliest document's go; for the others it is
    already known that they are repeats, which a row without passage tells.
    """

    def settle(strings: np.ndarray, hashes: np.ndarray, documents: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, pa.RecordBatch]:
        later = in_later_documents(strings, hashes, documents)
        documents, starts = documents[later], starts[later]
        first, many = string_runs(documents, starts)
        return ~later, passage_rows(documents[first] % parts, documents[first], starts[first], many, None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            lists = {name: batch[name].fill_null([]) if batch[name].null_count else batch[name] for name in ("shared", "common")}
            open_strings = []
            for first, offsets, data in blocks(batch["text"]):
                begins, many, rows, keys = key_runs(data, offsets)
                marks = mix(keys + mix(rows.astype(np.uint64)))
                known = {}
                for name, column in lists.items():
                    own = column.slice(first, len(offsets) - 1)
                    owners = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
                    known[name] = np.isin(marks, mix(own.flatten().to_numpy().view(np.uint64) + mix(owners.astype(np.uint64))))

                common = known["common"]
                if common.any():
                    run_no = np.repeat(np.flatnonzero(common), many[common])
                    places = begins[run_no] + np.arange(len(run_no)) - np.repeat(np.cumsum(many[common]) - many[common], many[common])
                    documents, starts = ids[first + rows[run_no]], places - offsets[rows[run_no]]
                    hashes = span_hashes(data, places, places + LENGTH)
                    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[places].view(f"S{LENGTH}").ravel()
                    kept, settled = settle(strings, hashes, documents, starts)
                    yield settled
                    open_strings.append((strings[kept], hashes[kept], documents[kept], starts[kept]))

                shared = known["shared"]
                if shared.any():
                    froms, tos, raw = begins[shared], begins[shared] + many[shared] + LENGTH - 1, data.tobytes()
                    passages = [raw[a:b] for a, b in zip(froms.tolist(), tos.tolist(), strict=True)]
                    part = (mix(keys[shared]) % np.uint64(parts)).astype(np.int32)
                    yield passage_rows(part, ids[first + rows[shared]], froms - offsets[rows[shared]], many[shared], passages)
            if open_strings:
                strings, hashes, documents, starts = (np.concatenate(x) for x in zip(*open_strings, strict=True))
                kept, settled = settle(strings, hashes, documents, starts)
                yield settled
                part = (hashes[kept] % np.uint64(parts)).astype(np.int32)
                yield passage_rows(part, documents[kept], starts[kept], np.ones(len(part)), [x.ljust(LENGTH, b"\0") for x in strings[kept].tolist()])

    return run


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each value, the place of the nearest smaller one before it, or -1.

    All that lies between a value and its candidate is at least as large, so from a
    candidate that is too large the search goes on at the candidate's own.
    """
    found = np.arange(len(values)) - 1
    open_places = np.arange(len(values))
    while len(open_places):
        at = found[open_places]
        open_places = open_places[(at >= 0) & (values[at] >= values[open_places])]
        found[open_places] = found[found[open_places]]
    return found


def common_lengths(suffixes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many first bytes each suffix shares with the one at ``others``; none for -1."""
    lengths = np.zeros(len(suffixes), np.int64)
    letters = suffixes.view(np.uint8).reshape(-1, LENGTH)
    for begin in range(0, len(suffixes), MATCHED):
        part = slice(begin, begin + MATCHED)
        differ = letters[part] != letters[others[part]]
        lengths[part] = np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH)
    return np.where(others >= 0, lengths, 0)


def previous_factors(suffixes: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """The length of each suffix's longest match that begins in an earlier document, up to ``LENGTH``.

    In suffix order, the longest such match is with the previous or the next suffix
    of a smaller document.  Equal suffixes are in the order of their documents.
    """
    by_document = np.argsort(documents, kind="stable")
    order = by_document[np.argsort(suffixes[by_document], kind="stable")]
    ordered, owners = suffixes[order], documents[order]
    before = previous_smaller(owners)
    after = len(owners) - 1 - previous_smaller(owners[::-1])[::-1]
    after[after == len(owners)] = -1
    lengths = np.empty(len(order), np.int64)
    lengths[order] = np.maximum(common_lengths(ordered, before), common_lengths(ordered, after))
    return lengths


def match_group(table: pa.Table) -> pa.Table:
    """doc_id, start and end of the matched bytes in a part of the passages."""
    settled = table.filter(pc.is_null(table["passage"]))
    table = table.filter(pc.is_valid(table["passage"])).combine_chunks()
    documents, starts, many = (table[c].to_numpy().astype(np.int64) for c in ("doc_id", "start", "many"))
    data = np.frombuffer(b"".join(table["passage"].to_pylist()), np.uint8)
    sizes = many + LENGTH - 1
    rows = np.repeat(np.arange(len(many)), many)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(many) - many, many)
    if len(rows):
        places = (np.cumsum(sizes) - sizes)[rows] + within
        suffixes = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[places].view(f"S{LENGTH}").ravel()
        matched = previous_factors(suffixes, documents[rows]) >= LENGTH
        rows, within = rows[matched], within[matched]
    documents, starts = documents[rows], starts[rows] + within
    first, many = string_runs(documents, starts)
    known = [settled[c].to_numpy().astype(np.int64) for c in ("doc_id", "start", "many")]
    documents, starts, many = (np.concatenate(x) for x in zip(known, (documents[first], starts[first], many), strict=True))
    return pa.table({"doc_id": documents, "start": starts, "end": starts + many + LENGTH - 1})


def removed_spans(starts: list[int], ends: list[int]) -> list[tuple[int, int]]:
    """Overlapping and touching spans merged, in order."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts, ends, strict=True)):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept_parts, all_spans, sizes = [], [], []
        for text, copied, starts, ends in zip(*(batch[c].to_pylist() for c in ("text", "copied", "starts", "ends")), strict=True):
            raw = (text or "").encode()
            spans = [(0, len(raw))] if copied and len(raw) >= LENGTH else removed_spans(starts or [], ends or [])
            edges = [0, *(x for span in spans for x in span), len(raw)]
            kept_parts.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            all_spans.append([{"start": a, "end": b} for a, b in spans])
            sizes.append(len(raw))
        spans = pa.array(all_spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), spans, pa.array(kept_parts, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"]
        )


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """Remove from each text the passages that a document with a smaller doc_id has too.

    Returns doc_id (unique in ``documents``), n_bytes, removed (an array of byte
    spans, start and end) and kept, the bytes left over.  Passages are judged on
    the whole texts as given, so what is removed from one document still counts
    for later ones.  A text equal to an earlier one is removed whole when it is
    long enough, and takes no further part.  NULL texts are empty; texts shorter
    than a passage stay as they are.  Rows without a doc_id have no place in the
    order and are left out.

    The number of groups to sort follows the size of the corpus, so that a group
    stays small however large the corpus is.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_bytes = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    least = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = least + n_bytes // SORTED_BYTES
    hashed = texts.select("doc_id", F.xxhash64("text").alias("one"), F.xxhash64(F.lit(1), "text").alias("two"))
    firsts = hashed.groupBy("one", "two").agg(F.min("doc_id").alias("first_id"))
    copies = hashed.join(firsts, ["one", "two"]).where("doc_id > first_id").select("doc_id", F.lit(True).alias("copied"))

    keys = shared_keys(texts, sampled_keys, least + n_bytes // COUNTED_BYTES)
    is_common = F.col("many") == VERY_MANY
    asked = keys.groupBy("doc_id").agg(
        F.collect_set(F.when(~is_common, F.col("key"))).alias("shared"), F.collect_set(F.when(is_common, F.col("key"))).alias("common")
    )
    asked = written(asked, "asked-keys")  # so that the shuffled keys can go before texts are shuffled
    passages = (
        texts.join(asked.join(copies, "doc_id", "left_anti"), "doc_id")
        .mapInArrow(candidate_passages(parts), "part int, doc_id long, start int, many int, passage binary")
    )
    matches = passages.groupBy("part").applyInArrow(match_group, "doc_id long, start long, end long")
    spans = matches.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    return (
        texts.join(spans, "doc_id", "left")
        .join(copies, "doc_id", "left")
        .mapInArrow(cut_texts, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
    )


def cut_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without the passages that earlier ones have."""
    cut = drop_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
