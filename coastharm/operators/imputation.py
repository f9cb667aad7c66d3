"""Fat-percentage imputation for samples without a fat measurement.

Lipid normalisation and the covariate columns need a sample's fat
percentage.  Samples without one get the mean of observed samples at the
most specific level that has enough support: the same station, species and
year; else station and species; else species; else all samples.  Every
level is one grouped aggregate, joined back on its keys, so the model is a
handful of shuffles of small tables whatever the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS: list[tuple[str, list[str]]] = [
    ("station_species_year", ["station", "species_EN", "year"]),
    ("station_species", ["station", "species_EN"]),
    ("species", ["species_EN"]),
    ("overall", []),
]


def impute_fat(samples: DataFrame, min_support: int = 3, levels: Sequence[tuple[str, list[str]]] = LEVELS) -> DataFrame:
    """Predict ``fat_percentage`` where it is missing.

    ``samples`` has one row per sample: source, sample_ID, station,
    species_EN, year and fat_percentage (NULL or non-positive when missing);
    further columns are kept.  The overall mean needs no minimum support.
    Returns the samples that lacked a value with the predicted value, the
    level used and the number of observed samples behind it.
    """
    fat = F.col("fat_percentage")
    observed = samples.where(fat.isNotNull() & (fat > 0))
    missing = samples.where(fat.isNull() | (fat <= 0)).drop("fat_percentage")
    out = missing.withColumns({"predicted": F.lit(None).cast("double"), "method": F.lit(None).cast("string"), "support": F.lit(None).cast("bigint")})
    for name, keys in levels:
        part_keys = ["source", *keys]
        means = observed.groupBy(*part_keys).agg(
            F.avg("fat_percentage").alias("__mean"), F.count(F.lit(1)).alias("__support")
        ).where(F.col("__support") >= (min_support if keys else 1))
        renamed = means.select(*[F.col(k).alias(f"__k_{k}") for k in part_keys], "__mean", "__support")
        cond = None
        for k in part_keys:
            c = out[k].eqNullSafe(renamed[f"__k_{k}"])
            cond = c if cond is None else cond & c
        joined = out.join(renamed, cond, "left")
        take = F.col("predicted").isNull() & F.col("__mean").isNotNull()
        out = joined.withColumns(
            {
                "predicted": F.when(take, F.col("__mean")).otherwise(F.col("predicted")),
                "method": F.when(take, F.lit(name)).otherwise(F.col("method")),
                "support": F.when(take, F.col("__support")).otherwise(F.col("support")),
            }
        ).drop(*[f"__k_{k}" for k in part_keys], "__mean", "__support")
    return out.select(
        *missing.columns,
        F.col("predicted").alias("fat_percentage"), "method", "support",
    )
