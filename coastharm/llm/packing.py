"""Pack tokenised documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coastharm.llm.ranking import order_cell, running_totals
from coastharm.llm.tables import written
from coastharm.session import ship_package

#: How the vocabulary's training text was split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = pa.list_(pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64())]))


@lru_cache(maxsize=2)
def load_encoding(ranks_path: str):
    """The byte-pair encoding of a file with one base64 token and its rank in each line."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def packed_ids(ids: np.ndarray) -> bytes:
    """Token ids as their width in bytes and compressed bytes: they are shuffled twice on their way into sequences."""
    width = 2 if ids.max(initial=0) < 2**16 else 4
    return bytes([width]) + pa.compress(ids.astype(f"<u{width}").tobytes(), "zstd", asbytes=True)


def plain_ids(packed: bytes, length: int) -> np.ndarray:
    """The ``length`` token ids of ``packed_ids``."""
    return np.frombuffer(pa.decompress(packed[1:], packed[0] * length, "zstd", asbytes=True), f"<u{packed[0]}")


def unpack_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences with their pieces' ids end to end."""
    for batch in batches:
        for begin in range(0, len(batch), 256):
            part = batch.slice(begin, 256)
            rows = part["held"].to_pylist()
            ids = [plain_ids(x["ids"], x["length"]) for row in rows for x in row]
            ends = np.cumsum([0, *(sum(x["length"] for x in row) for row in rows)])
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))
            pieces = [[{name: x[name] for name in ("doc_id", "piece", "start", "length")} for x in row] for row in rows]
            yield pa.RecordBatch.from_arrays([part["sequence_id"], tokens, pa.array(pieces, PLACED)], ["sequence_id", "token_ids", "pieces"])


def piece_lengths(n_ids: int, capacity: int) -> list[int]:
    """Cut a document that is too long into full pieces, after a shorter first one."""
    first = n_ids % capacity
    return [first] * (first > 0) + [capacity] * (n_ids // capacity)


def cut_documents(ranks_path: str, capacity: int, end_id: int, keep_ids: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks_path)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
                start = 0
                for piece, length in enumerate(piece_lengths(len(ids), capacity)):
                    own = ids[start : start + length]
                    out.append((doc_id, piece, start, length, zlib.crc32(own.tobytes()), packed_ids(own) if keep_ids else None)[: 5 + keep_ids])
                    start += length
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + keep_ids])

    return run


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over how often each length occurs.

    Returns runs (length, first rank, pieces a sequence, first sequence,
    offset): from that rank on, pieces of that length fill consecutive
    sequences, so many in each, from that offset.  Sequences with equal room are
    handled together, so the work depends on the number of lengths and not on
    the number of pieces.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # left over -> (first sequence, how many)
    rooms: list[int] = []
    runs, opened = [], 0

    def put(left: int, first: int, many: int) -> None:
        if left and many:
            if left not in room:
                room[left] = []
                insort(rooms, left)
            room[left].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, waiting = 0, counts[length]
        while waiting:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                many = -(-waiting // (capacity // length))
                put(capacity, opened, many)
                opened += many
                continue
            left = rooms[at]
            first, many = room[left].pop()
            if not room[left]:
                del room[left], rooms[at]
            each = min(left // length, waiting)
            used = min(many, waiting // each)
            runs.append((length, rank, each, first, capacity - left))
            put(left - each * length, first, used)
            put(left, first + used, many - used)
            rank += each * used
            waiting -= each * used
    return runs


def pack(documents: DataFrame, ranks_path: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Place every document, cut into pieces where it is too long, in a sequence.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset, and
    with ``keep_ids`` also ids, the piece's token ids as ``packed_ids``.
    Texts are read whole; a NULL or empty text is a document of the end id
    alone.  Only the number of pieces of each length, at most ``capacity``
    numbers, comes to the driver.  There the sequences are planned; each piece
    then takes the slot planned for its rank among the pieces of its length.
    Repeated rows are packed as often as they occur, and an empty table gives an
    empty result.  Executors find the vocabulary under ``ranks_path``.
    """
    ship_package(documents.sparkSession)
    columns = PIECES + ", ids binary" * keep_ids
    cut = cut_documents(ranks_path, capacity, end_id, keep_ids)
    pieces = written(documents.select("doc_id", "text").mapInPandas(cut, columns), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = sorted(plan_slots(counts, capacity))
    lengths, ranks, each, firsts, offsets = (np.array(x, dtype=np.int64) for x in zip(*plan, strict=True)) if plan else [np.zeros(0, np.int64)] * 5
    keys = lengths << 48 | ranks

    def take_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            run = np.searchsorted(keys, length << 48 | rank, "right") - 1
            nth = rank - ranks[run]
            slots = {"sequence_id": firsts[run] + nth // each[run], "offset": offsets[run] + nth % each[run] * length}
            yield pa.RecordBatch.from_pydict({name: batch[name] for name in batch.schema.names if name != "rank"} | slots)

    keyed = pieces.withColumn("cell", order_cell(F.xxhash64("doc_id", "piece"), 1024))
    ranked = running_totals(keyed, ["length"], "cell", ["doc_id", "piece"], name="rank").drop("cell")
    return ranked.mapInArrow(take_slots, f"{columns}, sequence_id long, offset long")


def packed_sequences(documents: DataFrame, ranks_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The training sequences themselves: sequence_id, token_ids and pieces.

    ``pieces`` tells in order which documents fill a sequence: doc_id, piece, start
    (its place among the document's tokens) and length.  All else is as in ``pack``.
    """
    piece = F.struct("offset", "doc_id", "piece", "start", "length", "ids")
    packed = pack(documents, ranks_path, capacity, end_id, keep_ids=True).groupBy("sequence_id").agg(F.sort_array(F.collect_list(piece)).alias("held"))
    placed = "array<struct<doc_id: long, piece: int, start: long, length: long>>"
    return packed.mapInArrow(unpack_ids, f"sequence_id long, token_ids array<int>, pieces {placed}")


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
