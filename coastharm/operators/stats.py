"""Robust statistics: exact group medians, trend tests, outliers, quantiles.

Exact medians never gather a group's values in one task.  Values are first
counted per (group, value), which aggregates map-side and collapses repeats
(censored results repeat their detection limit many times).  The counted
values are then range-partitioned on (group, value), so a hot group spans
many partitions in value order, and written once under the checkpoint
folder with each row's partition id, so the ids stay fixed for the passes
that follow.  Ranks come from a running count
inside each (group, partition) block plus the totals of the group's earlier
blocks; a group has at most one block per partition, so every window is
bounded by the partition size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coastharm.functions.normal import two_sided_p
from coastharm.session import work_dir


def _ranked_values(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, value, __c, __cum, __n): count of each distinct value, its
    cumulative count within the group in value order, and the group size."""
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    spark = df.sparkSession
    folder = work_dir(spark, "ranked_values")
    counted.repartitionByRange(*keys, value).withColumn("__pid", F.spark_partition_id()).write.parquet(folder)
    spread = spark.read.parquet(folder)
    inside = Window.partitionBy(*keys, "__pid").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = spread.withColumn("__lcum", F.sum("__c").over(inside))
    blocks = spread.groupBy(*keys, "__pid").agg(F.sum("__c").alias("__b"))
    earlier = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        *[F.col(k).alias(f"__o_{k}") for k in keys],
        F.col("__pid").alias("__o_pid"),
        F.coalesce(F.sum("__b").over(earlier), F.lit(0)).alias("__off"),
        F.sum("__b").over(Window.partitionBy(*keys)).alias("__n"),
    )
    cond = local["__pid"] == offsets["__o_pid"]
    for k in keys:
        cond = cond & local[k].eqNullSafe(offsets[f"__o_{k}"])
    joined = local.join(offsets, cond, "inner")
    return joined.select(*keys, value, "__c", (F.col("__off") + F.col("__lcum")).alias("__cum"), "__n")


def group_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    out: str = "median",
    count: str | None = None,
    extremes: tuple[str, str] | None = None,
) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values when even).

    NULL values are ignored; NULL keys form their own groups.  With
    ``count`` the group's number of non-NULL values is returned as well, with
    ``extremes`` (two column names) its least and greatest value.
    """
    keys = list(keys)
    ranked = _ranked_values(df, keys, value)
    lo = F.floor((F.col("__n") + 1) / 2)
    hi = F.floor(F.col("__n") / 2) + 1
    start = F.col("__cum") - F.col("__c")

    def covers(rank: Column) -> Column:
        return (start < rank) & (F.col("__cum") >= rank)

    wanted = covers(lo) | covers(hi)
    if extremes:
        wanted = wanted | (start == 0) | (F.col("__cum") == F.col("__n"))
    picked = ranked.where(wanted).groupBy(*keys).agg(
        F.max(F.when(covers(lo), F.col(value))).alias("__lo"),
        F.max(F.when(covers(hi), F.col(value))).alias("__hi"),
        F.max("__n").alias("__n"),
        F.min(value).alias("__least"),
        F.max(value).alias("__greatest"),
    )
    cols = [*keys, ((F.col("__lo") + F.col("__hi")) / 2).alias(out)]
    if count:
        cols.append(F.col("__n").cast("bigint").alias(count))
    if extremes:
        cols += [F.col("__least").alias(extremes[0]), F.col("__greatest").alias(extremes[1])]
    return picked.select(*cols)


def annual_medians(rows: DataFrame, series_keys: Sequence[str], year: str = "year", value: str = "value") -> DataFrame:
    """n and exact median per series and year."""
    return group_median(rows, [*series_keys, year], value, out="median_value", count="n")


def _series_arrays(medians: DataFrame, series_keys: Sequence[str], min_years: int) -> DataFrame:
    """One row per series with its (year, median) points sorted by year.

    A series has one point per year, so its array is bounded by the span of
    sampling years, not by the number of measurements.
    """
    series = medians.groupBy(*series_keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("year").alias("y"), F.col("median_value").alias("m")))).alias("pts")
    )
    return series.withColumn("n_years", F.size("pts")).where(F.col("n_years") >= min_years)


def _pair_values(fn) -> Column:
    """Array of fn(p_i, p_j) over all point pairs i < j of ``pts``."""
    idx = F.sequence(F.lit(1), F.size("pts"))
    return F.flatten(
        F.transform(
            idx,
            lambda i: F.transform(
                F.filter(idx, lambda j: j > i),
                lambda j: fn(F.element_at(F.col("pts"), i), F.element_at(F.col("pts"), j)),
            ),
        )
    )


def _with_slope(series: DataFrame) -> DataFrame:
    slopes = F.array_sort(_pair_values(lambda a, b: (b["m"] - a["m"]) / (b["y"] - a["y"])))
    series = series.withColumn("__s", slopes).withColumn("__k", F.size("__s"))
    k = F.col("__k")
    mid = F.when(
        k % 2 == 1, F.element_at("__s", ((k + 1) / 2).cast("int"))
    ).otherwise((F.element_at("__s", (k / 2).cast("int")) + F.element_at("__s", (k / 2 + 1).cast("int"))) / 2)
    return series.withColumn("slope", mid)


def _with_tau(series: DataFrame) -> DataFrame:
    signs = _pair_values(lambda a, b: F.signum(b["m"] - a["m"]).cast("bigint"))
    s = F.aggregate(signs, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    n = F.col("n_years")
    return series.withColumn("s", s).withColumn("tau", F.col("s") / (n * (n - 1) / 2))


def trends(medians: DataFrame, series_keys: Sequence[str], min_years: int = 5) -> DataFrame:
    """Theil-Sen slope, Mann-Kendall S and tau of each series with enough years."""
    return _with_tau(_with_slope(_series_arrays(medians, series_keys, min_years))).select(
        *series_keys,
        F.col("n_years").cast("int"),
        F.col("pts")[0]["y"].alias("first_year"),
        F.element_at("pts", -1)["y"].alias("last_year"),
        "slope",
        "s",
        "tau",
    )


def theil_sen(medians: DataFrame, series_keys: Sequence[str], min_years: int = 5) -> DataFrame:
    """Median of pairwise slopes of annual medians per series (value units per year)."""
    return trends(medians, series_keys, min_years).drop("s", "tau")


def mann_kendall(medians: DataFrame, series_keys: Sequence[str], min_years: int = 5) -> DataFrame:
    """Mann-Kendall S and Kendall's tau of annual medians per series."""
    return trends(medians, series_keys, min_years).drop("first_year", "last_year", "slope")


def coastwide_trends(medians: DataFrame, series_keys: Sequence[str], place: str, min_years: int = 5) -> DataFrame:
    """One trend and its significance over all places that have a series of their own.

    Adds up the places' Mann-Kendall S and its variances, which allow for years
    of equal median, and takes the median of all their pairwise slopes.
    """
    keys = [k for k in series_keys if k != place]
    ties = F.transform("pts", lambda p: F.size(F.filter("pts", lambda q: q["m"] == p["m"])))
    spread = lambda n: (n - 1) * (2 * n + 5)
    tied = F.aggregate(ties, F.lit(0).cast("bigint"), lambda total, t: total + spread(t))
    series = _with_tau(_series_arrays(medians, series_keys, min_years)).select(
        *keys,
        "s",
        (F.col("n_years").cast("bigint") * spread(F.col("n_years")) - tied).alias("v"),
        _pair_values(lambda a, b: (b["m"] - a["m"]) / (b["y"] - a["y"])).alias("slopes"),
    )
    summed = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("stations"), F.sum("s").alias("s"), F.sum("v").alias("v"))
    slopes = group_median(series.select(*keys, F.explode("slopes").alias("slope")), keys, "slope", out="slope")
    z = F.when(F.col("s") == 0, 0.0).otherwise((F.col("s") - F.signum("s")) / F.sqrt(F.col("v") / 18))
    return join_groups(summed.withColumn("z", z), slopes, keys).select(*keys, "stations", "s", "z", two_sided_p("z").alias("p_value"), "slope")


def flag_outliers(rows: DataFrame, keys: Sequence[str], value: str = "value", threshold: float = 3.5) -> DataFrame:
    """Rows whose robust z-score of ln(value) exceeds ``threshold``.

    z = (x - median) / (1.4826 * MAD) per group; groups with MAD 0 flag
    nothing.  The per-group medians have one row per group and are joined
    back null-safely (a NULL organ is a group of its own).
    """
    keys = list(keys)
    logged = rows.withColumn("__x", F.log(F.col(value)))
    med = group_median(logged, keys, "__x", out="__m")
    with_m = join_groups(logged, med, keys)
    dev = with_m.withColumn("__d", F.abs(F.col("__x") - F.col("__m")))
    mad = group_median(dev, keys, "__d", out="__mad")
    scored = join_groups(dev, mad, keys).withColumn(
        "z", (F.col("__x") - F.col("__m")) / (F.lit(1.4826) * F.col("__mad"))
    )
    return scored.where((F.col("__mad") > 0) & (F.abs("z") > threshold)).drop("__x", "__m", "__d", "__mad")


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each row with its group's columns; NULL keys match each other."""
    renamed = groups.select(*[F.col(k).alias(f"__g_{k}") for k in keys], *[c for c in groups.columns if c not in keys])
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(renamed[f"__g_{k}"])
        cond = c if cond is None else cond & c
    return rows.join(renamed, cond, "inner").drop(*[f"__g_{k}" for k in keys])


def approx_quantiles(rows: DataFrame, keys: Sequence[str], value: str = "value", probs: Sequence[float] = (0.1, 0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Exact counts and Greenwald-Khanna quantiles (rank error about n / accuracy)."""
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(probs), accuracy).alias("__q"),
    )
    names = [f"p{int(round(p * 100))}" for p in probs]
    return agg.select(*keys, "n", *[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)])
