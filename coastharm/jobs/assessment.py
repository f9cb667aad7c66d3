"""Assessment jobs for monitoring reports; each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coastharm.jobs.reports import SERIES_KEYS, staged_measurements, staged_with_units
from coastharm.jobs.tables import Tables
from coastharm.operators import assessment
from coastharm.operators.filters import exclude_purposes, filter_scope
from coastharm.operators.reshape import sample_covariates
from coastharm.plans.long import station_positions


def lipid_normalized_long_job(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_measurements(Tables(spark, folder))
    return assessment.lipid_normalized(staged, sample_covariates(staged)).select(
        "specimen_ID", "sample_ID", "contaminant_code_SGU", "contaminant", "organ",
        "fat_percentage", "value", "unit", "is_censored",
    )


def indicator_pcb_sums_job(spark: SparkSession, folder: str) -> DataFrame:
    return assessment.indicator_pcb_sums(lipid_normalized_long_job(spark, folder))


def detection_limit_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return assessment.detection_limit_history(staged_with_units(Tables(spark, folder)))


def specimen_tissue_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return assessment.specimen_tissue_coverage(staged_measurements(Tables(spark, folder)))


def site_type_contrast_job(spark: SparkSession, folder: str) -> DataFrame:
    return assessment.site_type_contrast(staged_with_units(Tables(spark, folder)))


def station_trend_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    positions = station_positions(t.features, station="nationellt_provplatsid", name="station_code_SGU")
    return assessment.station_trend_summary(staged_with_units(t), positions, SERIES_KEYS)


def nearest_reference_station_job(spark: SparkSession, folder: str) -> DataFrame:
    return assessment.nearest_reference_station(exclude_purposes(filter_scope(Tables(spark, folder).features)))
