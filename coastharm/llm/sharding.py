"""Cut a corpus into shards of near equal size that keep equal texts together."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coastharm.llm.ranking import CELLS, order_cell, running_totals
from coastharm.llm.tables import written

#: Atomic groups that a corpus is dealt into before cutting.
ATOMS = 65_536


def fits(totals: list[int], shards: int, capacity: int) -> list[int] | None:
    """Greedy cuts of ordered groups into at most ``shards`` runs of ``capacity``, or None.

    ``totals`` are the running sizes, from 0.  Each cut is an index into them.
    """
    cuts = [0]
    while cuts[-1] < len(totals) - 1:
        cut = bisect_right(totals, totals[cuts[-1]] + capacity) - 1
        if cut == cuts[-1] or len(cuts) > shards:
            return None
        cuts.append(cut)
    return cuts


def contiguous_cuts(sizes: list[int], shards: int) -> list[int]:
    """First group of each shard when ordered groups are cut with the least largest shard.

    Binary search finds the smallest capacity for which greedy cutting needs no
    more than ``shards`` runs.  Many cuts share that capacity; of those, each
    shard ends as near as it can to an even share of what is left, so one huge
    group does not leave other shards empty.
    """
    totals = [0, *accumulate(sizes)]
    low, high = max(max(sizes, default=0), -(-totals[-1] // shards)), totals[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(totals, shards, middle) else (middle + 1, high)
    # The earliest cuts from which the rest still fits: greedy cutting from the end.
    back = fits([0, *accumulate(reversed(sizes))], shards, low) or [0]
    earliest = [len(sizes) - cut for cut in back]
    earliest = [0] * (shards + 1 - len(earliest)) + earliest[::-1]
    cuts = [0]
    for shard in range(1, shards):
        start = totals[cuts[-1]]
        even = start + (totals[-1] - start) / (shards - shard + 1)
        nearest = bisect_right(totals, even) - 1
        if nearest + 1 < len(totals) and totals[nearest + 1] - even < even - totals[nearest]:
            nearest += 1
        furthest = bisect_right(totals, start + low) - 1
        cuts.append(min(max(nearest, earliest[shard], cuts[-1]), furthest))
    return cuts


def shard_by_bytes(documents: DataFrame, shards: int = 16, atoms: int = ATOMS) -> DataFrame:
    """Give every document a shard and a gapless slot in it.

    Returns doc_id, size, text_crc32, atom, shard and slot.  ``size`` is the
    text's UTF-8 bytes plus 1; a NULL text has no bytes and goes with the empty
    ones.  Documents are ordered by a hash of their text and dealt into
    ``atoms`` groups in that order, so copies of a text always share a group.
    Only the groups' sizes, at most ``atoms`` numbers, come to the driver; they
    are cut with the least largest shard.  Other columns are not read, repeated
    rows get a slot each, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = written(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            order_cell(F.xxhash64(text), atoms).alias("atom"),
            order_cell(F.xxhash64("doc_id")).alias("cell"),
        ),
        "shards",
    )
    found = {r["atom"]: r["size"] for r in slim.groupBy("atom").agg(F.sum("size").alias("size")).collect()}
    cuts = contiguous_cuts([found.get(i, 0) for i in range(atoms + 1)], shards)
    shard = sum((F.when(F.col("atom") >= cut, 1).otherwise(0) for cut in cuts[1:]), F.lit(0))
    placed = slim.withColumn("shard", shard.cast("int"))
    return running_totals(placed, ["shard"], "cell", ["doc_id"], name="slot").drop("cell")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 16 shards of near equal bytes."""
    placed = shard_by_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
