"""Row filters of the long and wide jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coastharm.functions.dates import sampling_date


@dataclass(frozen=True)
class Scope:
    """The extraction scope: species, habitat, medium and sampling years."""

    species: tuple[str, ...] = ("Abborre", "Tanglake")
    habitat: str = "HAV-BRACKV"
    medium: str = "Biota"
    first_year: int = 2014
    last_year: int = 2023

    def predicate(self) -> Column:
        d = sampling_date("provtagningsdatum")
        return (
            # The same years as plain text, so that the scan can skip other files.
            (F.col("provtagningsdatum") >= f"{self.first_year:04d}-")
            & (F.col("provtagningsdatum") < f"{self.last_year + 1:04d}-")
            & F.col("art").isin(*self.species)
            & (F.col("provplatsmiljo") == F.lit(self.habitat))
            & (F.col("media") == F.lit(self.medium))
            & d.between(F.lit(f"{self.first_year:04d}-01-01").cast("date"), F.lit(f"{self.last_year:04d}-12-31").cast("date"))
        )

    def cql2(self) -> str:
        """The same scope as a CQL2 text filter for the feature service."""

        def q(v: str) -> str:
            return "'" + v.replace("'", "''") + "'"

        species = ", ".join(q(s) for s in self.species)
        return (
            f"art IN ({species}) AND provplatsmiljo = {q(self.habitat)} AND media = {q(self.medium)}"
            f" AND provtagningsdatum >= DATE('{self.first_year:04d}-01-01')"
            f" AND provtagningsdatum <= DATE('{self.last_year:04d}-12-31')"
        )


DEFAULT_SCOPE = Scope()

# Sampling purposes left out of the harmonised table: national monitoring,
# screening, other and control programmes.
EXCLUDED_PURPOSES = ("NMO", "SCREENING", "OVRIGT", "KO")

# Stations of the city sheet that belong to the harmonised series.
CITY_STATIONS = ("Lilla Värtan", "Strömmen", "Brunnsviken")

# Parameter codes of the two sample covariates.
FAT_CODE = "CH12/68"
DRY_WEIGHT_CODE = "CH12/224"

BIOLOGICAL_GROUP = "Biological"


def filter_scope(df: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Keep rows of the extraction scope; comparisons are exact."""
    return df.where(scope.predicate())


def exclude_purposes(df: DataFrame, excluded: Sequence[str] = EXCLUDED_PURPOSES, column: str = "provtagningssyfte") -> DataFrame:
    """Drop the excluded purposes and rows without a purpose."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*excluded))


def require_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL or NaN."""
    types = dict(df.dtypes)
    for name in columns:
        df = df.where(F.col(name).isNotNull())
        if types[name] in ("double", "float"):
            df = df.where(~F.isnan(name))
    return df


def filter_allow_list(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    return df.where(F.col(column).isin(*allowed))


def exclude_group(df: DataFrame, group: str = BIOLOGICAL_GROUP, column: str = "substance_group") -> DataFrame:
    return df.where(F.col(column) != F.lit(group))
