"""Liver/muscle relations from specimens measured in both tissues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coastharm.functions import vocab
from coastharm.operators.joins import left_join_dimension

PAIR_KEYS = ["specimen_ID", "species_EN", "contaminant", "unit"]


def paired_tissue_ratios(staged: DataFrame, group: str = "PFAS") -> DataFrame:
    """Mean muscle and liver value per specimen, species, contaminant and unit.

    Only measured (uncensored) positive values with a known unit count.
    """
    rows = staged.where(
        (F.col("substance_group") == F.lit(group))
        & F.col("matvstd").isNull()
        & (F.col("value") > 0)
        & F.col("specimen_ID").isNotNull()
    ).withColumns({"unit": vocab.unit_label("enhet"), "species_EN": vocab.species_english("art")})
    rows = rows.where(F.col("unit").isNotNull())
    pairs = rows.groupBy(*PAIR_KEYS).agg(
        F.avg(F.when(F.col("organ") == "MUSKEL", F.col("value"))).alias("muscle"),
        F.avg(F.when(F.col("organ") == "LEVER", F.col("value"))).alias("liver"),
    )
    pairs = pairs.where(F.col("muscle").isNotNull() & F.col("liver").isNotNull())
    return pairs.withColumn("ratio", F.col("liver") / F.col("muscle"))


def estimate_tissue_factors(pairs: DataFrame, factors_long: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Geometric-mean liver/muscle ratio per species and contaminant, beside the supplied factor."""
    est = pairs.groupBy("species_EN", "contaminant").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.exp(F.avg(F.log("ratio"))).alias("factor"),
    ).where(F.col("n_pairs") >= min_pairs)
    given = factors_long.groupBy("species_EN", "contaminant").agg(F.avg("TC").alias("given_factor"))
    return left_join_dimension(est, given, ["species_EN", "contaminant"]).select(
        "species_EN", "contaminant", "n_pairs", "factor", "given_factor"
    )


def fit_tissue_regression(pairs: DataFrame, min_pairs: int = 5) -> DataFrame:
    """Least-squares fit of ln(liver) on ln(muscle) per species and contaminant.

    Slope and r2 come from the population covariance and variances, which
    Spark merges with numerically stable updates across partitions.
    """
    x, y = F.log("muscle"), F.log("liver")
    agg = pairs.groupBy("species_EN", "contaminant").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.covar_pop(x, y).alias("__cxy"),
        F.var_pop(x).alias("__vx"),
        F.var_pop(y).alias("__vy"),
        F.avg(x).alias("__mx"),
        F.avg(y).alias("__my"),
        (F.min(x) == F.max(x)).alias("__flat_x"),
        (F.min(y) == F.max(y)).alias("__flat_y"),
    ).where(F.col("n_pairs") >= min_pairs)
    slope = F.when(~F.col("__flat_x"), F.col("__cxy") / F.col("__vx"))
    r2 = F.when(~F.col("__flat_x") & ~F.col("__flat_y"), F.col("__cxy") * F.col("__cxy") / (F.col("__vx") * F.col("__vy")))
    return agg.select(
        "species_EN",
        "contaminant",
        "n_pairs",
        slope.alias("slope"),
        (F.col("__my") - slope * F.col("__mx")).alias("intercept"),
        r2.alias("r2"),
    )
