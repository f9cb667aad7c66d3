"""The long job: monitoring-service features -> harmonised long table.

The source feeds three branches that are joined back together:

* positions: in-scope rows before the purpose filter, distinct grid
  positions per station name, reprojected and averaged;
* covariates: fat and dry-weight rows of the staged table, averaged per
  laboratory sample;
* measurements: staged contaminant rows, recoded, converted and enriched.

The dimensions (substance lookup, tissue factors) are small; the two derived branches are aggregated before they are joined,
so only one row per station name or sample crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coastharm.functions import dates, vocab
from coastharm.functions.geo import reproject
from coastharm.operators.columns import conform_schema, select_rename
from coastharm.operators.filters import (
    DEFAULT_SCOPE,
    EXCLUDED_PURPOSES,
    Scope,
    exclude_group,
    exclude_purposes,
    filter_scope,
    require_values,
)
from coastharm.operators.joins import inner_join_dimension, left_join_dimension, null_safe_left_join
from coastharm.operators.measures import censor_from_flag, convert_tissue
from coastharm.operators.reshape import sample_covariates, unpivot_factors
from coastharm.schemas import DEFAULT_TARGET

STAGED_COLUMNS = [
    "specimen_ID", "sample_ID", "date", "year", "month", "day", "station_code_SGU",
    "station_name", "contaminant_code_SGU", "value", "enhet", "matvstd", "uncertainty",
    "art", "organ", "kon", "number_individuals", "laboratory", "analysinstrument",
    "analysmetod", "contaminant", "substance_group", "CAS_number",
]


def lookup_dimension(lookup: DataFrame) -> DataFrame:
    """The four lookup columns the jobs use, with the code renamed."""
    same = ["contaminant", "substance_group", "CAS_number"]
    return select_rename(lookup, {"UNIK_PARAMETERKOD": "contaminant_code_SGU"} | {name: name for name in same})


def reported_measurements(
    features: DataFrame, scope: Scope = DEFAULT_SCOPE, excluded_purposes: Sequence[str] = EXCLUDED_PURPOSES
) -> DataFrame:
    """Delivered rows in scope, of a regional purpose and with a value, unchanged."""
    return require_values(exclude_purposes(filter_scope(features, scope), excluded_purposes), ["matvardetal"])


def stage_measurements(
    features: DataFrame,
    lookup: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    excluded_purposes: Sequence[str] = EXCLUDED_PURPOSES,
) -> DataFrame:
    """Scope, purpose filter, renaming, date parts and substance lookup.

    Filters run before the projection so they reach the Parquet scan; the
    lookup is an inner join (unmatched codes are dropped).
    """
    rows = reported_measurements(features, scope, excluded_purposes)
    d = dates.sampling_date("provtagningsdatum")
    rows = rows.select(
        F.col("provkodoriginal").alias("specimen_ID"),
        F.col("rapportkodlabb").alias("sample_ID"),
        d.alias("date"),
        F.col("nationellt_provplatsid").alias("station_code_SGU"),
        F.col("provplatsnamn").alias("station_name"),
        F.col("ntlkemiparameterid").alias("contaminant_code_SGU"),
        F.col("matvardetal").alias("value"),
        "enhet",
        "matvstd",
        F.col("matosakerhet").alias("uncertainty"),
        "art",
        "organ",
        "kon",
        F.col("antal").cast("int").alias("number_individuals"),
        F.col("provplatstyp").alias("laboratory"),
        "analysinstrument",
        "analysmetod",
    ).withColumns(
        {"year": dates.year_of("date"), "month": dates.month_text("date"), "day": dates.day_text("date")}
    )
    staged = inner_join_dimension(rows, lookup_dimension(lookup), ["contaminant_code_SGU"])
    return staged.select(*STAGED_COLUMNS)


def station_positions(
    features: DataFrame, scope: Scope = DEFAULT_SCOPE, station: str = "provplatsnamn", name: str = "station_name"
) -> DataFrame:
    """Mean WGS 84 position per station over distinct in-scope grid positions.

    ``station`` is the field that tells stations apart, ``name`` its output
    column.  Purposes are not filtered.  Each distinct (station, e, n) counts
    once, so duplicates are removed before the (costly) reprojection; NULL
    stations form one group.  A row missing either coordinate is ignored.
    """
    pts = (
        filter_scope(features, scope)
        .where(F.col("e").isNotNull() & F.col("n").isNotNull())
        .select(F.col(station).alias(name), "e", "n")
        .distinct()
    )
    pts = reproject(pts, "e", "n")
    return pts.groupBy(name).agg(
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")
    )


def attach_sample_covariates(measurements: DataFrame, covariates: DataFrame, match_nulls: bool = True) -> DataFrame:
    """Fat and dry weight of each row's sample; NULL sample ids share one group."""
    return null_safe_left_join(measurements, covariates, "sample_ID", match_nulls=match_nulls)


def attach_station_positions(measurements: DataFrame, positions: DataFrame, match_nulls: bool = True) -> DataFrame:
    """Mean position by raw station name, then the short harbour names qualified."""
    joined = null_safe_left_join(measurements, positions, "station_name", match_nulls=match_nulls)
    return joined.withColumn("station_name", vocab.station_alias("station_name"))


def attach_factors(measurements: DataFrame, factors_long: DataFrame) -> DataFrame:
    """Pair each row with every factor row of equal species_EN and contaminant."""
    return left_join_dimension(measurements, factors_long, ["species_EN", "contaminant"])


def recode_measurements(staged: DataFrame, fill_july_gap: bool = False) -> DataFrame:
    """Vocabulary recodes and censoring labels of the long table."""
    out = staged.withColumns(
        {
            "season": dates.season("date", fill_july_gap=fill_july_gap),
            "species": vocab.species_latin("art"),
            "species_EN": vocab.species_english("art"),
            "sex": vocab.sex_name("kon"),
            "unit": vocab.unit_label("enhet"),
            "organ": vocab.organ_name("organ"),
            "laboratory": vocab.site_type("laboratory"),
            "class": F.lit("Fish"),
        }
    )
    return censor_from_flag(out, "matvstd")


def pfas_liver_equivalent(staged: DataFrame, factors: DataFrame) -> DataFrame:
    """Liver-equivalent PFAS values: muscle rows times the species' factor."""
    pfas = staged.where(F.col("substance_group") == F.lit("PFAS")).withColumns(
        {"species_EN": vocab.species_english("art"), "organ": vocab.organ_name("organ")}
    )
    paired = attach_factors(pfas, unpivot_factors(factors))
    converted = convert_tissue(paired).where(F.col("value").isNotNull())
    return converted.select(
        "specimen_ID", "sample_ID", "station_code_SGU", "species_EN", "contaminant",
        "organ", "value", "uncertainty", "matvstd",
    )


def converted_measurements(staged: DataFrame, factors: DataFrame) -> DataFrame:
    """The contaminant rows of the long table without positions and covariates.

    For work that needs neither, this saves two joins with tables as large as the feed.
    """
    rows = attach_factors(recode_measurements(exclude_group(staged)), unpivot_factors(factors))
    return convert_tissue(rows).where(F.col("value").isNotNull())


def harmonize_long(
    features: DataFrame,
    lookup: DataFrame,
    factors: DataFrame,
    target: Sequence[tuple[str, str]] = DEFAULT_TARGET,
    scope: Scope = DEFAULT_SCOPE,
    excluded_purposes: Sequence[str] = EXCLUDED_PURPOSES,
    fill_july_gap: bool = False,
    match_nulls: bool = True,
) -> DataFrame:
    """In-scope service features -> harmonised long table of the target schema.

    ``factors`` has a column of tissue factors for each species, or is already
    in long form (contaminant, species_EN, TC).
    """
    if "TC" not in factors.columns:
        factors = unpivot_factors(factors)
    positions = station_positions(features, scope)
    staged = stage_measurements(features, lookup, scope, excluded_purposes)
    covariates = sample_covariates(staged)
    rows = recode_measurements(exclude_group(staged), fill_july_gap=fill_july_gap)
    rows = attach_sample_covariates(rows, covariates, match_nulls)
    rows = attach_factors(rows, factors)
    rows = convert_tissue(rows)
    rows = attach_station_positions(rows, positions, match_nulls)
    rows = rows.where(F.col("value").isNotNull())
    return conform_schema(rows, target)
