"""Link near-duplicate documents by the Jaccard similarity of their five-word shingles.

Prefix filtering under two global token orders finds the candidates.  In any
order of all shingles, two similar sets must share some of their first ones.
The first order is by hash; documents whose leading shingles are hardly shared
at all have no partner and drop out.  The second puts rare shingles first, so that
passages which many documents share hardly ever make a candidate.  Pairs found in
the second order must also share enough leading shingles in the first; only pairs
that pass both are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coastharm.llm.tables import scratch_folder, written
from coastharm.llm.text_arrays import LOWER, SPACED_WORD, blocks, gram_hashes, mix, span_hashes, word_bounds
from coastharm.operators.graph import connected_components
from coastharm.session import ship_package

SHINGLE = 5
#: Two documents link when 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Growth of set sizes from one size band to the next; more than between any two linked sets.
BAND = 1.3
LEADING_SCHEMA = "doc_id long, n_shingles long, set_key long, leading array<long>"


def least_shared(n):
    """Shingles that a set of ``n`` has in common with any partner, at least."""
    return (PERCENT * n + 99) // 100


def overlap_asked(n):
    """Leading shingles that two sets must share, when the smaller one has ``n``."""
    return n // 10 + 1


def leading(n):
    """How many leading shingles of a set of ``n`` are looked at."""
    return n - least_shared(n) + np.minimum(overlap_asked(n), least_shared(n))


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's different shingle hashes in ascending order, end to end, and where rows begin."""
    data = LOWER[data]
    starts, ends, rows = word_bounds(data, offsets, SPACED_WORD)
    words = span_hashes(data, starts, ends)
    hashes, first = gram_hashes(words, rows, SHINGLE)
    row_words = np.searchsorted(rows, np.arange(len(offsets)))
    n_words = np.diff(row_words)
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE))
    whole = np.zeros(len(short), np.uint64)
    for i in range(SHINGLE - 1):
        more = n_words[short] > i
        whole[more] = mix(whole[more] + words[row_words[short[more]] + i])
    hashes, rows = np.concatenate([hashes, whole]), np.concatenate([rows[first], short])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(offsets)))


def leading_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, n_shingles, set_key, which equal sets have in common, and the first shingles by hash."""
    for batch in batches:
        for first, offsets, data in blocks(batch["text"]):
            hashes, starts = shingle_sets(data, offsets)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
            n = np.diff(starts)
            keys = mix(sums[starts[1:]] - sums[starts[:-1]] + n.astype(np.uint64))
            taken = np.minimum(leading(n), n)
            kept = np.arange(len(hashes)) - np.repeat(starts[:-1], n) < np.repeat(taken, n)
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(taken)]).astype(np.int32), hashes[kept].view(np.int64))
            columns = [batch["doc_id"][first : first + len(n)], pa.array(n), pa.array(keys.view(np.int64)), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "leading"])


def set_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in leading_shingles(batches):
        yield batch.select(["doc_id", "n_shingles", "set_key"])


def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, offsets, data in blocks(batch["text"]):
            hashes, starts = shingle_sets(data, offsets)
            lists = pa.ListArray.from_arrays(starts.astype(np.int32), hashes.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"][first : first + len(lists)], lists], ["doc_id", "shingles"])


def least(n: Column) -> Column:
    """``least_shared`` as a column."""
    return F.floor((n * PERCENT + 99) / 100)


def shared_leading(n: Column) -> Column:
    """Leading shingles by hash that two similar sets share, when the smaller one has ``n``."""
    return F.least(F.floor(n / 10) + 1, least(n))


def n_leading(n: Column) -> Column:
    """``leading`` as a column."""
    return n - least(n) + shared_leading(n)


def with_partners(documents: DataFrame, firsts: DataFrame) -> DataFrame:
    """Those of ``firsts`` (doc_id, n, set_key) that share enough leading shingles with other sets.

    Shingles that only one set has are counted, for which one aggregation does.
    """
    rows = documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(leading_shingles, LEADING_SCHEMA)
    found = rows.select("set_key", F.explode("leading").alias("key")).groupBy("key").agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("last"))
    own = found.where("set_key = last").groupBy("set_key").agg(F.count("*").alias("own"))
    shared = n_leading(F.col("n")) - F.coalesce("own", F.lit(0))
    return firsts.join(own, "set_key", "left").where(shared >= shared_leading(least(F.col("n")))).select("doc_id", "n")


def rare_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """doc_id, n, key and place: the rarest shingles of each set, as far as a partner must share one.

    ``place`` counts the set's rarer shingles.  Those that no other set has come
    first; they need no rows of their own.
    """
    rows = sets.select("doc_id", F.explode("shingles").alias("key"))
    shared = rows.groupBy("key").agg(F.count("*").alias("many")).where("many > 1")
    ordered = rows.join(shared, "key").groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("many", "key"))).alias("shared"))
    own = F.col("n") - F.size("shared")
    room = F.col("n") - least(F.col("n")) + 1 - own
    return (
        ordered.join(members, "doc_id")
        .where(room > 0)
        .select("doc_id", "n", own.alias("own"), F.posexplode(F.slice("shared", 1, room.cast("int"))).alias("at", "found"))
        .select("doc_id", "n", F.col("found.key").alias("key"), (F.col("own") + F.col("at")).alias("place"))
    )


def found_by_hash(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) that are candidates in the order by hash as well."""
    n = F.size("shingles")
    firsts = sets.select("doc_id", n.alias("n"), F.slice("shingles", 1, n_leading(n).cast("int")).alias("leading"))
    a, b = (firsts.select(*[F.col(c).alias(f"{side}_{c}") for c in firsts.columns]) for side in "ab")
    shared = F.size(F.array_intersect("a_leading", "b_leading"))
    both = pairs.join(a, F.col("a") == F.col("a_doc_id")).join(b, F.col("b") == F.col("b_doc_id"))
    return both.where(shared >= shared_leading(F.least("a_n", "b_n"))).select("a", "b")


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar enough."""
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b"
    )
    common = F.size(F.array_intersect("left", "right"))
    return (
        both.withColumn("common", common)
        .where(100 * F.col("common") >= PERCENT * (F.size("left") + F.size("right") - F.col("common")))
        .select("a", "b")
    )


def may_link() -> Column:
    """Whether two sets can be similar if the shingle at these places is the first they share."""
    left = F.least(F.col("n") - F.col("place"), F.col("other_n") - F.col("other_place"))
    return (100 + PERCENT) * left >= PERCENT * (F.col("n") + F.col("other_n"))


def linkable(pairs: DataFrame) -> DataFrame:
    return (
        pairs.where((F.col("doc_id") != F.col("other_doc_id")) & may_link())
        .select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b"))
        .distinct()
    )


def components_of(members: DataFrame, links: DataFrame, folder: str | None = None) -> DataFrame:
    joined = connected_components(links).withColumnRenamed("node", "doc_id")
    both = members.join(joined, "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("component"))
    return written(both, "components", folder)


def unjoined(placed: DataFrame) -> DataFrame:
    """Pairs of ``placed`` rows (doc_id, n, key, place, component) in different components that may link.

    Partners are looked up among sets of about the same size.  A set whose shared
    shingles come too late for all of those needs no look-up, so a page that many
    documents hold beside text of their own makes no pairs.
    """
    main = placed.groupBy("key").agg(
        F.min_by("component", F.struct(F.col("place") / F.col("n"), F.col("doc_id"))).alias("main"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
    )
    band = F.floor(F.log("n") / F.log(F.lit(BAND)))
    open_keys = placed.join(main.where("low < high").select("key", "main"), "key").withColumn("band", band)
    # may_link() asks of either set: PERCENT * the other's size <= reach.
    reach = 100 * F.col("n") - (100 + PERCENT) * F.col("place")
    every = open_keys.select(
        "key",
        F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band"),
        reach.alias("other_reach"),
        *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "n", "place", "component")],
    )
    best = every.groupBy("key", "band").agg(F.max("other_reach").alias("farthest"), F.min("other_n").alias("smallest"))
    # Of two sets in different components, at least one is outside its pivot's.
    outside = (
        open_keys.where("component != main")
        .join(best, ["key", "band"])
        .where((PERCENT * F.col("n") <= F.col("farthest")) & (PERCENT * F.col("smallest") <= reach))
        .select("key", "band", "doc_id", "n", "place", "component")
    )
    return outside.join(every, ["key", "band"]).where((F.col("component") != F.col("other_component")) & may_link())


def linked_components(documents: DataFrame, firsts: DataFrame, scratch: str) -> DataFrame:
    """doc_id and component of those ``firsts`` (doc_id, n, set_key) that may have a partner.

    All candidates with a shingle in common are first compared with one of them,
    that with the fewest rarer shingles.  In a group of edited copies this is the
    least edited one, which joins most of them.  Then the candidate pairs that are
    not yet in one component are compared, so no link is lost.
    """
    members = written(with_partners(documents, firsts), "members", scratch)
    sets = written(
        documents.select("doc_id", "text").join(members, "doc_id", "left_semi").mapInArrow(whole_sets, "doc_id long, shingles array<long>"),
        "whole-sets",
        scratch,
    )
    rare = written(rare_shingles(members, sets), "rare-shingles", scratch)

    member = F.struct("doc_id", "n", "place")
    pivots = rare.groupBy("key").agg(F.min_by(member, F.struct(F.col("place") / F.col("n"), F.col("doc_id"))).alias("pivot"))
    stars = rare.join(pivots, "key").select("doc_id", "n", "place", *[F.col(f"pivot.{c}").alias(f"other_{c}") for c in ("doc_id", "n", "place")])
    links = written(similar(found_by_hash(linkable(stars), sets), sets), "links-to-pivots", scratch)

    rest = unjoined(rare.join(components_of(members, links, scratch), "doc_id"))
    more = written(similar(found_by_hash(linkable(rest), sets), sets), "other-links", scratch)
    return components_of(members, links.unionByName(more))


def link(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the least doc_id reachable over links.

    Words are parted by ASCII white space and compared without regard to A-Z
    case.  A text of fewer than five words has one shingle, all its words.  NULL
    and wordless texts have none and link with nothing.  Documents with equal
    sets are linked through the first of them, so copies are never paired.
    Repeated rows give repeated rows.  Rows without a doc_id link with nothing
    and have no component.
    """
    ship_package(documents.sparkSession)
    keyed = written(documents.select("doc_id", "text").mapInArrow(set_keys, "doc_id long, n_shingles long, set_key long"), "shingle-sets")
    classes = keyed.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    firsts = classes.where("first_id is not null").select(F.col("first_id").alias("doc_id"), F.col("n_shingles").alias("n"), "set_key")
    with scratch_folder(documents.sparkSession) as scratch:
        components = linked_components(documents, firsts, scratch)
    return (
        keyed.join(classes, ["set_key", "n_shingles"], "left")
        .join(components.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id")).alias("component_id"))
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The document with the least doc_id of each component, with all its columns.

    Documents without words are kept, and so are all rows without a doc_id.  Rows
    with one doc_id count as one document.
    """
    firsts = link(documents).where("doc_id = component_id").select("doc_id")
    kept = documents.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(documents.where("doc_id is null"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return link(spark.read.parquet(f"{folder}/documents.parquet"))
