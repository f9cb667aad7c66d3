"""Reshaping: factor sheets to long form, wide measurements to long form, covariate pivots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coastharm.operators.columns import col
from coastharm.operators.filters import DRY_WEIGHT_CODE, FAT_CODE


def unpivot_factors(factors: DataFrame, species: Sequence[str] = ("perch", "eelpout"), require: str = "perch", ids: Sequence[str] = ("contaminant",)) -> DataFrame:
    """Per-species factor columns -> (contaminant or other ids, species_EN, TC).

    Rows without a ``require`` factor are dropped first, so a factor known
    only for another species is lost, as in the source sheet handling.
    Missing factors of other species are left out of the result.
    """
    kept = factors.where(F.col(require).isNotNull())
    long = kept.unpivot(
        ids=list(ids),
        values=[col(s) for s in species],
        variableColumnName="species_EN",
        valueColumnName="TC",
    )
    return long.where(F.col("TC").isNotNull()).select(
        *ids, "species_EN", F.col("TC").cast("double").alias("TC")
    )


def unpivot_measurements(
    wide: DataFrame,
    ids: Sequence[str],
    measures: Sequence[str],
    headers: Mapping[str, str] | None = None,
    variable: str = "header",
    value: str = "value",
) -> DataFrame:
    """Melt measurement columns into (ids..., header, value) rows.

    ``headers`` maps a column name to the label written in ``variable``
    (the sheet header it stands for).  NULL and NaN cells give no row.
    """
    headers = headers or {}
    long = wide.select(
        *[col(i) for i in ids],
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(headers.get(m, m)).alias(variable), col(m).cast("double").alias(value))
                    for m in measures
                ]
            )
        ).alias("__cell"),
    )
    long = long.select(*[col(i) for i in ids], F.col(f"__cell.{variable}").alias(variable), F.col(f"__cell.{value}").alias(value))
    return long.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))


def sample_covariates(
    staged: DataFrame,
    fat_code: str = FAT_CODE,
    dry_weight_code: str = DRY_WEIGHT_CODE,
    key: str = "sample_ID",
) -> DataFrame:
    """Mean fat and dry-weight percentage per sample, from covariate rows.

    One aggregation with conditional means replaces a group-then-pivot:
    the partial aggregate runs map-side, so each task ships one row per
    sample it saw.  Every repeated row counts; a sample without one of
    the covariates gets NULL for it.
    """
    cov = staged.where(F.col("contaminant_code_SGU").isin(fat_code, dry_weight_code))
    return cov.groupBy(key).agg(
        F.avg(F.when(F.col("contaminant_code_SGU") == fat_code, F.col("value"))).alias("fat_percentage"),
        F.avg(F.when(F.col("contaminant_code_SGU") == dry_weight_code, F.col("value"))).alias("dry_weight_percentage"),
    )
