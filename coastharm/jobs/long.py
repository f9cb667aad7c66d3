"""Jobs of the long (monitoring service) family; each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coastharm.functions import dates, vocab
from coastharm.functions.geo import reproject
from coastharm.jobs.tables import Tables
from coastharm.operators import columns
from coastharm.operators.filters import DEFAULT_SCOPE, Scope, exclude_group, exclude_purposes, filter_scope
from coastharm.operators.reshape import sample_covariates, unpivot_factors
from coastharm.plans import long as plan


def filter_scope_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered rows inside the extraction scope, unchanged."""
    return filter_scope(Tables(spark, folder).features)


def exclude_purposes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered rows without an excluded or missing sampling purpose."""
    return exclude_purposes(Tables(spark, folder).features)


def stage_measurements_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return plan.stage_measurements(t.features, t.lookup)


def sample_covariates_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sample_covariates(plan.stage_measurements(t.features, t.lookup))


def station_positions_job(spark: SparkSession, folder: str) -> DataFrame:
    return plan.station_positions(Tables(spark, folder).features)


def attach_sample_covariates_job(spark: SparkSession, folder: str, match_nulls: bool = True) -> DataFrame:
    t = Tables(spark, folder)
    staged = plan.stage_measurements(t.features, t.lookup)
    rows = plan.attach_sample_covariates(exclude_group(staged), sample_covariates(staged), match_nulls)
    return rows.select(
        "specimen_ID", "sample_ID", "contaminant_code_SGU", "contaminant", "organ", "value",
        "fat_percentage", "dry_weight_percentage",
    )


def attach_station_positions_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    staged = exclude_group(plan.stage_measurements(t.features, t.lookup))
    rows = plan.attach_station_positions(staged, plan.station_positions(t.features))
    return rows.select("specimen_ID", "contaminant_code_SGU", "station_code_SGU", "station_name", "latitude", "longitude")


def pfas_liver_equivalent_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return plan.pfas_liver_equivalent(plan.stage_measurements(t.features, t.lookup), t.factors)


def conform_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return columns.conform_schema(plan.stage_measurements(t.features, t.lookup), t.target())


def unpivot_factors_job(spark: SparkSession, folder: str) -> DataFrame:
    return unpivot_factors(Tables(spark, folder).factors)


def _distinct_values(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return Tables(spark, folder).features.select(column).distinct()


def derive_date_parts_job(spark: SparkSession, folder: str) -> DataFrame:
    d = dates.sampling_date("provtagningsdatum")
    return (
        _distinct_values(spark, folder, "provtagningsdatum")
        .withColumn("date", d)
        .select("provtagningsdatum", "date", dates.year_of("date").alias("year"),
                dates.month_text("date").alias("month"), dates.day_text("date").alias("day"))
    )


def classify_season_job(spark: SparkSession, folder: str, fill_july_gap: bool = False) -> DataFrame:
    return _distinct_values(spark, folder, "provtagningsdatum").select(
        "provtagningsdatum", dates.season(dates.sampling_date("provtagningsdatum"), fill_july_gap).alias("season")
    )


def recode_species_job(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_values(spark, folder, "art").select(
        "art", vocab.species_latin("art").alias("species"), vocab.species_english("art").alias("species_EN")
    )


def recode_units_job(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_values(spark, folder, "enhet").select("enhet", vocab.unit_label("enhet").alias("unit"))


def recode_organ_job(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_values(spark, folder, "organ").select(
        F.col("organ").alias("source_organ"), vocab.organ_name("organ").alias("organ")
    )


def recode_sex_job(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_values(spark, folder, "kon").select("kon", vocab.sex_name("kon").alias("sex"))


def recode_site_type_job(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_values(spark, folder, "provplatstyp").select(
        "provplatstyp", vocab.site_type("provplatstyp").alias("laboratory")
    )


def censor_from_flag_job(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_values(spark, folder, "matvstd").select(
        "matvstd", vocab.loq_lod_label("matvstd").alias("LOQ_LOD"), vocab.censored_from_flag("matvstd").alias("is_censored")
    )


def alias_stations_job(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_values(spark, folder, "provplatsnamn").select(
        "provplatsnamn", vocab.station_alias("provplatsnamn").alias("station_name")
    )


def reproject_points_job(spark: SparkSession, folder: str) -> DataFrame:
    pts = (
        Tables(spark, folder).features.select("e", "n")
        .where(F.col("e").isNotNull() & F.col("n").isNotNull())
        .distinct()
    )
    return reproject(pts, "e", "n")


def harmonize_long_table(spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The harmonised long table as a lazy plan (no export)."""
    t = Tables(spark, folder)
    return plan.harmonize_long(t.features, t.lookup, t.factors, t.target(), scope)
