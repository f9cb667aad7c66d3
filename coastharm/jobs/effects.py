"""Jobs that prepare monitoring data for studies of biological effects; each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coastharm.functions import vocab
from coastharm.jobs.reports import SERIES_KEYS, staged_measurements, staged_with_units, upsert_analysis_results_job
from coastharm.jobs.tables import Tables
from coastharm.jobs.wide import harmonize_wide_table
from coastharm.operators import assessment, censored, effects, stats
from coastharm.operators.filters import BIOLOGICAL_GROUP
from coastharm.operators.reshape import sample_covariates, unpivot_factors
from coastharm.plans.long import converted_measurements, stage_measurements
from coastharm.session import ship_package, work_dir

LIPID_BASED = ("BFRs", "PCBs")


def specimen_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every measurement, one row per specimen.

    The staged rows are written once, since lists of contaminants and of biological
    measures both start from them and the current table is costly to read.
    """
    t = Tables(spark, folder)
    target = work_dir(spark, "specimen_profiles")
    stage_measurements(upsert_analysis_results_job(spark, folder), t.lookup).write.parquet(f"{target}/staged")
    staged = spark.read.parquet(f"{target}/staged")
    return effects.specimen_profiles(converted_measurements(staged, t.factors), staged.where(F.col("substance_group") == BIOLOGICAL_GROUP))


def contaminant_correlations_job(spark: SparkSession, folder: str) -> DataFrame:
    return effects.contaminant_correlations(staged_with_units(Tables(spark, folder)))


def station_pollution_score_job(spark: SparkSession, folder: str) -> DataFrame:
    return effects.station_pollution_score(staged_with_units(Tables(spark, folder)))


def coastwide_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    ship_package(spark)
    medians = stats.annual_medians(staged_with_units(Tables(spark, folder)), SERIES_KEYS)
    return stats.coastwide_trends(medians, SERIES_KEYS, "station_code_SGU")


def censored_levels_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = staged_with_units(Tables(spark, folder)).where((F.col("value") > 0) & (F.col("value") < float("inf")))
    rows = rows.withColumns({"species_EN": vocab.species_english("art"), "is_censored": vocab.censored_from_flag("matvstd")})
    return censored.censored_levels(rows, [*effects.KIND, "year"])


def compare_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """City sheet beside the regional feed's perch, both with BFRs and PCBs on a lipid basis."""
    t = Tables(spark, folder)
    staged = staged_measurements(t)
    perch = staged.where(F.col("art") == "Abborre")
    others = converted_measurements(perch, t.factors).where(~F.col("substance_group").isin(*LIPID_BASED))
    lipid = assessment.lipid_normalized(perch, sample_covariates(staged), LIPID_BASED).withColumn("organ", vocab.organ_name("organ"))
    columns = ["contaminant", "organ", "unit", "year", "value"]
    return effects.compare_sources(harmonize_wide_table(spark, folder), others.select(*columns).unionByName(lipid.select(*columns)))


def harmonization_losses_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return effects.harmonization_losses(t.features, t.lookup, unpivot_factors(t.factors))
