"""A hash tree over a dataset, with a proof for every row.

Rows of a group are leaves in order.  Each run of ``WIDTH`` neighbouring hashes is
hashed to one until a group has one left, and the groups' hashes are joined in the
same way.  The tree is built in blocks of neighbouring hashes that a task reduces
on its own.  What a block's proofs need from outside it is the same for all of its
rows; it comes from the block above and is cogrouped with them, so that one task
can reduce the block, complete its proofs and follow them to the root.
"""

from __future__ import annotations

import hashlib
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coastharm.llm.tables import written
from coastharm.session import ship_package

#: Hashes that are joined to one.
WIDTH = 8
#: Levels that a task reduces, and the hashes in a block below them.
LEVELS = 3
BLOCK = WIDTH**LEVELS
#: Characters of a hash.
SIZE = 64

STEPS = "array<struct<place: int, others: string>>"
ARROW_STEPS = pa.list_(pa.struct([("place", pa.int32()), ("others", pa.string())]))
PROVED = f"tree string, place long, id long, hash string, proof {STEPS}, subroot string, root string, folded string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def field(value: Column) -> Column:
    """A value with its number of bytes before it, so that no two rows read alike; ``-`` for NULL."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_of(*values: Column) -> Column:
    """The hash of a row's values in order."""
    return F.sha2(F.concat(*map(field, values)), 256)


def levels_of(size: int) -> int:
    """How many levels a block of a tree with ``size`` hashes reduces."""
    levels = 0
    while size > 1 and levels < LEVELS:
        size, levels = -(-size // WIDTH), levels + 1
    return levels


def joined(hashes: list[str]) -> list[str]:
    """The next level: one hash for each run of neighbours."""
    return [digest("".join(hashes[i : i + WIDTH])) for i in range(0, len(hashes), WIDTH)]


def top_of_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    hashes = block["hash"].to_pylist()
    for _ in range(levels_of(block["size"][0].as_py())):
        hashes = joined(hashes)
    return pa.table({"tree": block["tree"][:1], "place": block["block"][:1], "hash": hashes})


def steps_within(hashes: list[str], levels: int) -> list[list[dict]]:
    """For each hash, its place among those it is joined with at every level, and the others there."""
    steps: list[list[dict]] = [[] for _ in hashes]
    span = 1
    for _ in range(levels):
        for begin in range(0, len(hashes), WIDTH):
            run = hashes[begin : begin + WIDTH]
            for place in range(len(run)):
                step = {"place": place, "others": "".join(run[:place] + run[place + 1 :])}
                first = (begin + place) * span
                for own in steps[first : first + span]:
                    own.append(step)
        hashes, span = joined(hashes), span * WIDTH
    return steps


def fold(claim: str, proof: list[dict]) -> str:
    """The root that a leaf leads to with the other hashes of its proof."""
    for step in proof:
        at = step["place"] * SIZE
        claim = digest(step["others"][:at] + claim + step["others"][at:])
    return claim


def finish_block(block: pa.Table, above: pa.Table) -> pa.Table:
    """Put the steps above a block behind those within it, and fold each row's claim."""
    outer = above.to_pylist()[0]
    block = block.sort_by("place")
    within = steps_within(block["hash"].to_pylist(), levels_of(block["size"][0].as_py()))
    proofs = [own + (outer["proof"] or []) for own in within]
    folded = [fold(claim, proof) for claim, proof in zip(block["claim"].to_pylist(), proofs, strict=True)]
    tops = {name: pa.array([outer[name]] * len(proofs), pa.string()) for name in ("subroot", "root")}
    kept = {name: block[name] for name in ("tree", "place", "id", "hash")}
    return pa.table(kept | {"proof": pa.array(proofs, ARROW_STEPS)} | tops | {"folded": folded})


def numbered(leaves: DataFrame) -> DataFrame:
    """Add each leaf's place in its tree, from 0, and the tree's size.

    Leaves are sorted into ranges, which are written first; the ranges' counts then
    tell where each begins, so that no task needs a whole tree.
    """
    ranges = written(leaves.repartitionByRange("tree", "id", "hash").withColumn("range", F.spark_partition_id()), "leaf-ranges")
    counts = ranges.groupBy("tree", "range").count()
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("tree", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"), F.sum("count").over(tree).alias("size"))
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy("id", "hash")) - 1
    return (
        ranges.withColumn("within", within)
        .join(starts, ["tree", "range"])
        .select("tree", (F.col("start") + F.col("within")).alias("place"), "size", "id", "hash", "claim")
    )


def tiers_of(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, then the tops of their blocks, and so on until every tree has one hash."""
    block = F.floor(F.col("place") / BLOCK).alias("block")
    tiers = [written(leaves.select("*", block), "leaves")]
    largest = tiers[0].agg(F.max("size")).first()[0] or 0
    while largest > 1:
        below = tiers[-1]
        tops = below.groupBy("tree", "block").applyInArrow(top_of_block, "tree string, place long, hash string")
        sizes = below.groupBy("tree").agg(F.ceil(F.max("size") / BLOCK).alias("size"))
        node = tops.join(sizes, "tree").select("tree", "place", "size", F.lit(None).cast("long").alias("id"), "hash", F.col("hash").alias("claim"), block)
        tiers.append(written(node, "tops"))
        largest = -(-largest // BLOCK)
    return tiers


def proved(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf with its proof, from the top tier down.

    ``above`` has, for each tree, the steps that lead on from its top: tree, block
    (0), proof, subroot and root.
    """
    for tier in reversed(tiers):
        done = tier.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(finish_block, PROVED)
        above = done.select("tree", F.col("place").alias("block"), "proof", "subroot", "root")
    return done


def prove(leaves: DataFrame) -> DataFrame:
    """Build the hash tree of a dataset and prove where each row stands in it.

    ``leaves`` has id (long), lang, the group of the row, hash, the row's hash when
    the tree was built, and claim, its hash as it is now.  In each group leaves
    ascend by id; groups ascend by name in byte order, NULL first.

    Returns lang, id, hash, proof, subroot, root and folded.  ``proof`` has a step for
    each level: the hash's place among those it is joined with, and the others in
    order.  ``folded`` is the root that follows from the claim; it equals ``root``
    only for an unchanged row.  Rows without an id come first, repeated rows are
    leaves of their own, and an empty table gives an empty result.
    """
    ship_package(leaves.sparkSession)
    # The empty name stands for NULL; all others begin with an equals sign.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("tree")
    tiers = tiers_of(numbered(written(leaves.select(tree, "id", "hash", "claim"), "hashes")))

    # The groups are the leaves of one last tree; there are only as many as languages.
    order = Window.orderBy("tree")
    groups = tiers[-1].select(
        F.lit("").alias("tree"), (F.row_number().over(order) - 1).cast("long").alias("place"), F.count("*").over(Window.partitionBy()).alias("size"),
        F.row_number().over(order).cast("long").alias("id"), "hash", F.col("hash").alias("claim"), F.col("tree").alias("name"),
    )
    groups = written(groups, "groups")
    last = tiers_of(groups.drop("name"))
    no_steps = F.array().cast(STEPS)
    top = last[-1].select("tree", F.lit(0).cast("long").alias("block"), no_steps.alias("proof"), F.lit(None).cast("string").alias("subroot"), F.col("hash").alias("root"))
    above = (
        proved(last, top)
        .join(groups.select("place", "name"), "place")
        .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"), "proof", F.col("hash").alias("subroot"), "root")
    )
    name = F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30))
    return proved(tiers, written(above, "above-groups")).select(name.alias("lang"), "id", "hash", "proof", "subroot", "root", "folded")


def proved_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The hash tree of all documents by language, checked against a copy in which a third of the texts lost their capitals."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    row = partial(leaf_of, F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"))
    leaves = documents.select(F.col("doc_id").alias("id"), "lang", row(F.col("text")).alias("hash"), F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, row(lower)).alias("claim"))
    found = prove(leaves.withColumn("claim", F.coalesce("claim", "hash")))
    others = F.array_join(F.transform("proof", lambda step: step["others"]), "")
    return found.select(
        F.col("id").alias("doc_id"), F.col("hash").alias("leaf"), "subroot", "root", F.sha2(others, 256).alias("proof_sha256"), F.col("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )
