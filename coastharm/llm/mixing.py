"""Mix sources in given proportions by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coastharm.llm.ranking import CELLS, order_cell, running_totals
from coastharm.llm.tables import written


def word_count(text: Column) -> Column:
    """Number of words parted by ASCII white space; none for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has source and source_size.  Sources in code point order, NULL
    last, get ``weights`` in turn and split ``share`` times the total size by
    weight.  None gets more than ``repeats`` times its own size; what it would
    have had beyond that goes to the others by weight.  The table has one row
    for each source.  Returns source, source_no, source_size and target.
    """
    limit = F.col("source_size") * repeats
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Sources reach their limits in the order of limit over weight.
    earlier = Window.orderBy("fills_at", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1))
        .withColumn("fills_at", limit / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) * share - F.coalesce(F.sum(limit).over(earlier), F.lit(0)))
        .withColumn("rest", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
        .withColumn("level", F.max(F.col("left") / F.col("rest")).over(everything))
        .select("source", "source_no", "source_size", F.least(limit.cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def queue(
    sized: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2, seed: int = 0
) -> DataFrame:
    """Queue the documents of all sources in one order and cut it at the budget.

    ``sized`` has doc_id, source, size and any payload columns.  Each source's
    documents are shuffled by a hash; those of a source that is repeated queue
    again behind its last one.  A document's virtual time is the words of its
    source up to it, over the source's target.  It is taken at the document's
    middle, so that a long one is neither held back to its end nor let in early.
    All documents are lined up by time, and the line is cut where its words reach
    the budget, which is the sum of the targets.  So every source gets its share,
    give or take half a document.

    Adds source_size, target and times, the times at which the document is taken:
    none, one, or more when it repeats.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Written first, so that Spark knows how small the table is before it plans to shuffle whole documents by source.
    targets = written(source_targets(sizes, weights, share, repeats), "targets")
    order = F.xxhash64(F.lit(seed), "doc_id")
    placed = (
        sized.withColumnRenamed("source", "own_source")
        .join(targets, F.col("own_source").eqNullSafe(F.col("source")))
        .drop("own_source")
        .withColumn("place", order)
        .withColumn("cell", order_cell(order))
    )
    lined = running_totals(placed, ["source_no"], "cell", ["place", "doc_id"], "size")
    time = lambda again: (F.col("before") + F.col("source_size") * again + F.col("size") / 2) / F.col("target")
    lined = lined.withColumn("times", F.when(F.col("size") > 0, F.array(*map(time, range(repeats)))).otherwise(F.array().cast("array<double>")))
    end = last_time(lined.select("doc_id", "size", F.explode("times").alias("time")), targets)
    return lined.withColumn("times", F.filter("times", lambda t: t <= end)).drop("source_no", "place", "cell", "before")


def last_time(line: DataFrame, targets: DataFrame) -> float:
    """The time of the last document in line that the budget has room for, or for half of it."""
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    cells = written(line.withColumn("cell", F.floor(F.col("time") * CELLS)), "line")
    totals = running_totals(cells, [], "cell", ["time", "doc_id"], "size")
    return totals.where(F.col("before") + F.col("size") / 2 <= budget).agg(F.max("time")).first()[0] or 0.0


def mix(documents: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: documents in queue order, repeated as often as they are taken.

    Keeps the columns of ``documents``, whatever their names.  Documents without
    words add nothing to the mix and are left out.  A NULL source is a source of
    its own, repeated rows count each, and an empty table gives an empty one.
    """
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    return (
        queue(sized, **settings)
        .select("row", F.explode("times").alias("time"))
        .repartitionByRange("time")
        .sortWithinPartitions("time")
        .select("row.*")
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the mix of all sources takes."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    sized = written(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return queue(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("times")).cast("long").alias("taken")
    )
