"""Find which 64-bit keys of a document also occur in other documents.

Keys travel packed: each batch of documents sends one row of sorted keys to each
range of keys, so a key costs a few bytes and no row of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Occurrences in one batch of documents from which a key counts as very common.
COMMON = 64
#: The count reported for very common keys.
VERY_MANY = 1 << 40


def planes(values: np.ndarray) -> bytes:
    """The values' bytes, all first ones first; sorted or small numbers then compress well."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: list[bytes]) -> np.ndarray:
    parts = [np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel() for x in data if x]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _pack(ranges: int, keys_of: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in keys_of(batches):
            sizes = pc.binary_length(batch["keys"]).to_numpy() // 8
            keys = np.frombuffer(batch["keys"].buffers()[2] or b"", np.uint64)[: sizes.sum()]
            docs = np.repeat(batch["doc_id"].to_numpy(), sizes)
            order = np.argsort(keys, kind="stable")
            keys, docs = keys[order], docs[order]
            first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
            many = np.diff(first, append=len(keys))
            common = np.repeat(many >= COMMON, many)
            named = keys[first[many >= COMMON]]
            rows = {"part": [], "kind": [], "docs": [], "keys": []}

            def send(kind: int, keys: np.ndarray, docs: np.ndarray) -> None:
                parts = np.searchsorted(edges, keys, "right")
                cuts = np.flatnonzero(np.diff(parts, prepend=-1, append=ranges))
                for a, b in zip(cuts.tolist(), cuts[1:].tolist(), strict=False):
                    for name, x in zip(rows, (int(parts[a]), kind, planes(docs[a:b]), planes(keys[a:b].view(np.int64))), strict=True):
                        rows[name].append(x)

            send(0, keys[~common], docs[~common])
            send(1, named, np.zeros(len(named), np.int64))
            # Very common keys are known to be shared: their documents are dealt out evenly.
            common_docs, common_keys = docs[common], keys[common].view(np.int64)
            shares = min(ranges, -(-len(common_keys) // COMMON))
            begin = int(common_keys[0]) % ranges if shares else 0
            for share in range(shares):
                own = slice(share, None, shares)
                for name, x in zip(rows, ((begin + share) % ranges, 2, planes(common_docs[own]), planes(common_keys[own])), strict=True):
                    rows[name].append(x)
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([("part", pa.int32()), ("kind", pa.int32()), ("docs", pa.binary()), ("keys", pa.binary())]))

    return run


def _count(table: pa.Table) -> pa.Table:
    kinds = np.array(table["kind"])
    docs, keys = table["docs"].to_pylist(), table["keys"].to_pylist()
    of = lambda values, kind: from_planes([x for x, k in zip(values, kinds, strict=True) if k == kind])
    own_docs, own_keys, named = of(docs, 0), of(keys, 0), np.unique(of(keys, 1))
    order = np.argsort(own_keys, kind="stable")
    own_docs, own_keys = own_docs[order], own_keys[order]
    first = np.flatnonzero(np.diff(own_keys, prepend=~own_keys[:1]) != 0)
    many = np.diff(first, append=len(own_keys))
    counts = np.repeat(np.where(np.isin(own_keys[first], named), VERY_MANY, many), many)
    shared = counts > 1
    common_docs, common_keys = of(docs, 2), of(keys, 2)
    return pa.table(
        {
            "doc_id": np.concatenate([own_docs[shared], common_docs]),
            "key": np.concatenate([own_keys[shared], common_keys]),
            "many": np.concatenate([counts[shared], np.full(len(common_docs), VERY_MANY)]),
        }
    )


def shared_keys(documents: DataFrame, keys_of: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], ranges: int) -> DataFrame:
    """The keys that occur in two documents or more, with each of their documents.

    ``keys_of`` turns batches of ``documents`` into batches of doc_id (long) and
    keys, the document's different keys as binary 64-bit numbers.  Returns doc_id, key and many, the number of documents
    with that key.  A key that is very common in any batch of documents has
    ``many`` = ``VERY_MANY`` everywhere.  Such keys are never gathered: each batch
    names them once, and their documents are dealt out evenly.  Keys are counted in
    ``ranges`` groups; let their number grow with the documents.
    """
    packed = documents.mapInArrow(_pack(ranges, keys_of), "part int, kind int, docs binary, keys binary")
    return packed.groupBy("part").applyInArrow(_count, "doc_id long, key long, many long")
