"""Coverage summaries of the staged measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coastharm.functions import vocab


def _censored():
    return F.col("matvstd").isin(*vocab.CENSORING_FLAGS)


def station_year_summary(staged: DataFrame) -> DataFrame:
    """Rows, specimens, censored results and contaminants per station, year and group."""
    return staged.groupBy("station_code_SGU", "year", "substance_group").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("specimen_ID").alias("specimens"),
        F.count_if(F.coalesce(_censored(), F.lit(False))).alias("censored"),
        F.count_distinct("contaminant").alias("contaminants"),
    )


def censoring_rate_by_substance(staged: DataFrame) -> DataFrame:
    """Share of censored results per substance."""
    out = staged.groupBy("contaminant_code_SGU", "contaminant").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(_censored(), F.lit(False))).alias("censored"),
    )
    return out.withColumn("censored_share", F.col("censored") / F.col("rows"))


def specimen_summary(staged: DataFrame) -> DataFrame:
    """One catalogue row per specimen: rows, tissues, contaminants and date span.

    The organ list is a set of delivered tissue codes, so it stays a few
    entries long however many rows a specimen has.
    """
    return (
        staged.where(F.col("specimen_ID").isNotNull())
        .groupBy("specimen_ID")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set("organ")).alias("organs"),
            F.count_distinct("contaminant").alias("contaminants"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def approx_distinct_specimens(features: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct specimens per station."""
    return features.groupBy("nationellt_provplatsid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("provkodoriginal", rsd=relative_error).alias("specimens_approx"),
    )
