"""Exact search for the nearest vectors by inner product, in tiles.

Vectors travel in blocks.  A task multiplies blocks of queries with the blocks of
one shard of candidates, keeps the best of every tile, and the shards' short lists
are then merged in a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coastharm.llm.tables import written
from coastharm.session import ship_package

#: Vectors in a block of candidates and of queries.
CANDIDATES, QUERIES = 2048, 512
#: Blocks of candidates in a shard, at most on average.
SHARD_BLOCKS = 64
#: Short lists that are merged at a time.
FAN = 32

BLOCK = "dims int, ids binary, units binary"
#: Marks a query's own row among the scores.
OWN = np.iinfo(np.int64).min


def takes_part(vector: Column) -> Column:
    """Whether all components of a vector are finite numbers."""
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def packed_units(units: np.ndarray) -> bytes:
    """Whole numbers in two bytes each where all fit, else as doubles."""
    return units.astype("<i2" if np.abs(units).max(initial=0) < 2**15 else "<f8").tobytes()


def unpacked_units(packed: bytes, vectors: int, dims: int) -> np.ndarray:
    """The doubles of ``packed_units``, a row for each vector."""
    kind = "<i2" if len(packed) == 2 * vectors * dims else "<f8"
    return np.frombuffer(packed, kind).reshape(vectors, dims).astype(np.float64)


def pack_blocks(size: int, scale: int):
    """Blocks of up to ``size`` vectors of one length, with components in whole units of 1 / ``scale``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for dims in np.unique(lengths).tolist():
                rows = pa.array(np.flatnonzero(lengths == dims))
                ids = batch["id"].take(rows).to_numpy()
                units = np.floor(batch["vector"].take(rows).flatten().to_numpy().reshape(len(ids), dims) * scale)
                parts = [slice(i, i + size) for i in range(0, len(ids), size)]
                yield pa.RecordBatch.from_pydict(
                    {"dims": pa.array([dims] * len(parts), pa.int32()), "ids": [ids[x].tobytes() for x in parts], "units": [packed_units(units[x]) for x in parts]}
                )

    return run


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """All inner products of whole numbers, exactly.

    Doubles add whole numbers up to 2**53 without rounding; vectors that could
    pass that are multiplied as Python's integers.
    """
    most = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if most < 2**53:
        return (queries @ candidates.T).astype(np.int64)
    whole = lambda x: np.array([int(v) for v in x.ravel()], dtype=object).reshape(x.shape)
    return (whole(queries) @ whole(candidates).T).astype(np.int64)


def first_of_each(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Indices of each query's ``k`` highest scores, ties to smaller ids."""
    order = np.lexsort((ids, ~scores, queries))
    ordered = queries[order]
    starts = np.flatnonzero(np.diff(ordered, prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[rank < k]


def best_of_tile(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, candidate id and score of each query's best candidates in a tile."""
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, [scores.shape[1] - k]]
    else:
        least = OWN
    queries, at = np.nonzero((scores >= least) & (scores > OWN))
    found = scores[queries, at]
    best = first_of_each(queries, ids[at], found, k)
    return queries[best], ids[at[best]], found[best]


def multiply_tiles(k: int):
    """Each query's best candidates in runs of tiles with one block of queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, queries, units, lists, shard = None, None, None, [], 0

        def merged() -> pa.RecordBatch:
            number, ids, scores = (np.concatenate(x) for x in zip(*lists, strict=True))
            best = first_of_each(number, ids, scores, k)
            columns = {"query_id": queries[number[best]], "shard": np.full(len(best), shard), "id": ids[best], "score": scores[best]}
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            for i in range(len(batch)):
                tile = {name: batch[name][i].as_py() for name in ("shard", "dims", "query_block", "ids", "units")}
                if key != (tile["shard"], tile["query_block"]):
                    if lists:
                        yield merged()
                    key, lists, shard = (tile["shard"], tile["query_block"]), [], tile["shard"]
                    queries = np.frombuffer(batch["query_ids"][i].as_py(), np.int64)
                    units = unpacked_units(batch["query_units"][i].as_py(), len(queries), tile["dims"])
                ids = np.frombuffer(tile["ids"], np.int64)
                scores = products(units, unpacked_units(tile["units"], len(ids), tile["dims"]))
                scores[queries[:, None] == ids] = OWN
                lists.append(best_of_tile(scores, ids, k))
        if lists:
            yield merged()

    return run


def merge_lists(lists: DataFrame, k: int, shards: int) -> DataFrame:
    """Merge the shards' lists, some at a time, until each query has one; adds rank."""
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    while shards > FAN:
        shards = -(-shards // FAN)
        lists = lists.withColumn("shard", F.floor(F.col("shard") / FAN)).withColumn("rank", rank("query_id", "shard")).where(F.col("rank") <= k)
    return lists.withColumn("rank", rank("query_id")).where(F.col("rank") <= k)


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 10, scale: int = 1024, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Components are taken in whole units of 1 / ``scale``, rounded down, so scores
    are exact integers.  Returns query_id, rank (from 1), id and score; equal
    scores are ranked by id.  Rows with the query's own id are no candidates, and
    a query with fewer than ``k`` has them all.

    Rows without an id, NULL vectors and vectors with a NULL, NaN or infinite
    component take no part, and only vectors of equal length are compared.  A
    repeated candidate row counts as often as it occurs, a repeated query row
    once.  Other columns are not read.  An empty table gives an empty result.
    """
    spark = candidates.sparkSession
    ship_package(spark)
    usable = lambda rows: rows.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & takes_part(F.col("vector"))
    )
    blocks = written(usable(candidates).mapInArrow(pack_blocks(CANDIDATES, scale), BLOCK).withColumn("block", F.monotonically_increasing_id()), "candidates")
    asked = usable(queries).dropDuplicates(["id"]).mapInArrow(pack_blocks(QUERIES, scale), BLOCK)
    asked = written(asked.withColumn("query_block", F.monotonically_increasing_id()), "queries")

    many = blocks.count()
    shards = min(many, max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-many // SHARD_BLOCKS)))
    left = asked.select(
        F.explode(F.sequence(F.lit(0), F.lit(max(shards, 1) - 1))).alias("shard"), "dims", "query_block", F.col("ids").alias("query_ids"), F.col("units").alias("query_units")
    )
    right = blocks.select(F.pmod(F.xxhash64("block"), F.lit(max(shards, 1))).cast("int").alias("shard"), "dims", "ids", "units")
    # Every shard needs a copy of all queries.  Together these are far larger than the table
    # that Spark judges them by, so they are shuffled and never collected for a broadcast.
    lists = left.hint("merge").join(right, ["shard", "dims"]).mapInArrow(multiply_tiles(k), "query_id long, shard long, id long, score long")
    return merge_lists(lists, k, shards).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    found = nearest(vectors.where("vec_id % 100 = 0"), vectors)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
