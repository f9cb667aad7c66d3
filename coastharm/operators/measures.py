"""Measurement conversions: censoring, tissue conversion, lipid normalisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coastharm.functions import vocab


def censor_from_flag(df: DataFrame, flag: str = "matvstd") -> DataFrame:
    """Add ``LOQ_LOD`` and ``is_censored`` from the service's measurement flag."""
    return df.withColumns({"LOQ_LOD": vocab.loq_lod_label(flag), "is_censored": vocab.censored_from_flag(flag)})


def censor_from_sign(df: DataFrame, value: str = "value") -> DataFrame:
    """Zero or negative means below the limit; the absolute value is the limit."""
    v = F.col(value)
    return df.withColumns({"is_censored": v <= F.lit(0.0), value: F.abs(v)})


def convert_tissue(
    df: DataFrame,
    group: str = "PFAS",
    from_organ: str = "Muscle",
    to_organ: str = "Liver",
    factor: str = "TC",
) -> DataFrame:
    """Muscle values of the group become liver equivalents: value x factor.

    Both expressions are evaluated in one projection so each sees the old
    organ.  A row that needs conversion but has no factor gets a NULL value
    (dropped later); a NULL organ leaves the row unchanged.
    """
    convert = (F.col("substance_group") == F.lit(group)) & (F.col("organ") == F.lit(from_organ))
    return df.withColumns(
        {
            "value": F.when(convert, F.col("value") * F.col(factor)).otherwise(F.col("value")),
            "organ": F.when(convert, F.lit(to_organ)).otherwise(F.col("organ")),
        }
    )


def normalize_to_lipid(
    df: DataFrame,
    groups: Sequence[str] = ("BFRs", "PCBs"),
    wet_unit: str = "ng.g-1.ww-1",
    lipid_unit: str = "ng.g-1.lw-1",
    fat: str = "fat_percentage",
) -> DataFrame:
    """Wet-weight values of the groups divided by the fat fraction.

    A NULL or zero fat percentage gives a NULL value, so the row is dropped
    downstream instead of carrying an infinite concentration.
    """
    applies = F.col("substance_group").isin(*groups) & (F.col("unit") == F.lit(wet_unit))
    fraction = F.col(fat) / F.lit(100.0)
    return df.withColumns(
        {
            "value": F.when(applies, F.try_divide(F.col("value"), F.when(fraction != 0, fraction))).otherwise(F.col("value")),
            "unit": F.when(applies, F.lit(lipid_unit)).otherwise(F.col("unit")),
        }
    )
