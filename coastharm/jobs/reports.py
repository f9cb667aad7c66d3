"""Reports, quality checks and statistics; each job takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coastharm.functions import vocab
from coastharm.functions.text import station_year_id
from coastharm.jobs.tables import Tables
from coastharm.operators import coverage, quality, stats, tissue
from coastharm.operators.filters import FAT_CODE, exclude_group
from coastharm.operators.graph import connected_components
from coastharm.operators.imputation import impute_fat
from coastharm.operators.joins import null_safe_left_join
from coastharm.operators.releases import release_changes
from coastharm.operators.reshape import unpivot_factors
from coastharm.plans import long as long_plan
from coastharm.session import checkpoint_root, work_dir
from coastharm.sources.versions import KeyedTable

SERIES_KEYS = ["station_code_SGU", "contaminant", "organ", "unit"]


def staged_measurements(t: Tables) -> DataFrame:
    return long_plan.stage_measurements(t.features, t.lookup)


def staged_with_units(t: Tables) -> DataFrame:
    """Staged contaminant rows with a harmonised unit (rows without one left out)."""
    rows = exclude_group(staged_measurements(t)).withColumn("unit", vocab.unit_label("enhet"))
    return rows.where(F.col("unit").isNotNull())


def station_year_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.station_year_summary(exclude_group(staged_measurements(Tables(spark, folder))))


def censoring_rate_by_substance_job(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.censoring_rate_by_substance(exclude_group(staged_measurements(Tables(spark, folder))))


def specimen_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.specimen_summary(staged_measurements(Tables(spark, folder)))


def approx_distinct_specimens_job(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.approx_distinct_specimens(Tables(spark, folder).features)


def validate_measurements_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write accepted rows unchanged and quarantine failing rows with their reasons."""
    t = Tables(spark, folder)
    accepted, failing = quality.split_valid(t.features, t.lookup)
    out = work_dir(spark, "validate_measurements")
    accepted.write.parquet(f"{out}/accepted")
    failing.select("feature_id", "fetched_at", "reasons").write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def unmatched_parameter_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.unmatched_parameter_codes(t.features, t.lookup)


def duplicate_feature_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_feature_report(Tables(spark, folder).features)


def drop_repeated_results_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.drop_repeated_results(Tables(spark, folder).features)


def fetched_until(features: DataFrame, days: int = 28) -> Column:
    """Whether a row was fetched no later than ``days`` after the table's first."""
    return F.col("fetched_at") <= features.select(F.min("fetched_at")).scalar() + F.expr(f"INTERVAL {int(days)} DAYS")


def merge_deliveries(spark: SparkSession, features: DataFrame, target: str) -> KeyedTable:
    """Merge the early fetches and then the late ones into the table of current features in ``target``."""
    table = KeyedTable(spark, target, features.schema)
    early = fetched_until(features)
    table.merge(features.where(early), "early")
    table.merge(features.where(~early), "late")
    return table


def upsert_analysis_results_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the deliveries into a current table keyed by feature_id, kept in ``target`` (default: a new folder)."""
    return merge_deliveries(spark, Tables(spark, folder).features, target or work_dir(spark, "current_features")).read()


def release_changes_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Results that late and corrected deliveries added to, changed in or withdrew from the released table.

    A release has the current version of every feature that the harmonised table
    would use.  Both releases are read at once from one table, as it was before and is after the merge.
    """
    t = Tables(spark, folder)
    table = merge_deliveries(spark, t.features, target or work_dir(spark, "released_features"))
    names = t.lookup.groupBy(F.col("UNIK_PARAMETERKOD").alias("ntlkemiparameterid")).agg(F.min("contaminant").alias("contaminant"))
    release = lambda rows: long_plan.reported_measurements(rows).join(names, "ntlkemiparameterid")
    return release_changes(both=table.read_both(1, release))


def lookup_integrity_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.lookup_integrity_report(Tables(spark, folder).lookup)


def station_name_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.station_name_conflicts(Tables(spark, folder).features)


def late_arrival_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrival_report(Tables(spark, folder).features)


def annual_median_concentration_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = staged_with_units(Tables(spark, folder))
    return stats.annual_medians(rows, SERIES_KEYS).select(*SERIES_KEYS, "year", "n", "median_value")


def theil_sen_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    medians = stats.annual_medians(staged_with_units(Tables(spark, folder)), SERIES_KEYS)
    return stats.theil_sen(medians, SERIES_KEYS)


def mann_kendall_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    medians = stats.annual_medians(staged_with_units(Tables(spark, folder)), SERIES_KEYS)
    return stats.mann_kendall(medians, SERIES_KEYS)


def flag_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = staged_with_units(Tables(spark, folder)).where(F.col("value") > 0)
    flagged = stats.flag_outliers(rows, ["contaminant", "unit", "organ"])
    return flagged.select("specimen_ID", "contaminant", "unit", "organ", "value", "z")


def approx_concentration_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.approx_quantiles(staged_with_units(Tables(spark, folder)), ["contaminant", "unit"])


def paired_tissue_ratios_job(spark: SparkSession, folder: str) -> DataFrame:
    pairs = tissue.paired_tissue_ratios(staged_measurements(Tables(spark, folder)))
    return pairs.select(*tissue.PAIR_KEYS, "muscle", "liver", "ratio")


def estimate_tissue_factors_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return tissue.estimate_tissue_factors(tissue.paired_tissue_ratios(staged_measurements(t)), unpivot_factors(t.factors))


def fit_tissue_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    return tissue.fit_tissue_regression(tissue.paired_tissue_ratios(staged_measurements(Tables(spark, folder))))


def specimen_sample_linkage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of specimens linked through shared report codes.

    Node ids carry a type prefix ("0" specimen, "1" report) so that the least
    node of a component, which labels it, is always its least specimen code
    (string order is code point order).
    """
    checkpoint_root(spark)
    f = Tables(spark, folder).features
    links = f.where(F.col("provkodoriginal").isNotNull() & F.col("rapportkodlabb").isNotNull()).select(
        F.concat(F.lit("0"), "provkodoriginal").alias("a"), F.concat(F.lit("1"), "rapportkodlabb").alias("b")
    ).distinct()
    comp = connected_components(links)
    sizes = comp.groupBy("component").agg(
        F.count_if(F.col("node").startswith("0")).alias("specimens"),
        F.count_if(F.col("node").startswith("1")).alias("samples"),
    )
    specimens = null_safe_left_join(comp.where(F.col("node").startswith("0")), sizes, "component")
    return specimens.select(
        F.substring("node", 2, 1 << 30).alias("provkodoriginal"),
        F.substring("component", 2, 1 << 30).alias("component"),
        F.col("specimens").cast("bigint"),
        F.col("samples").cast("bigint"),
    )


def impute_fat_percentage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted fat percentage of service samples and sheet rows that lack one.

    Service rows without a sample id count as one sample for each specimen.
    Sheet rows have no sample id; their specimen id is the station and year.
    """
    t = Tables(spark, folder)
    staged = staged_measurements(t)
    service = staged.groupBy("sample_ID", F.when(F.col("sample_ID").isNull(), F.col("specimen_ID")).alias("specimen_ID")).agg(
        F.min("station_code_SGU").alias("station"),
        F.min(vocab.species_english("art")).alias("species_EN"),
        F.min("year").alias("year"),
        F.avg(F.when(F.col("contaminant_code_SGU") == FAT_CODE, F.col("value"))).alias("fat_percentage"),
    ).withColumn("source", F.lit("service"))
    sheet = t.fish_sheet.select(
        F.lit("city_sheet").alias("source"),
        F.lit(None).cast("string").alias("sample_ID"),
        station_year_id("lokal", "ar").alias("specimen_ID"),
        F.col("lokal").alias("station"),
        F.coalesce(vocab.species_english(F.initcap("art")), F.lower("art")).alias("species_EN"),
        F.col("ar").try_cast("int").alias("year"),
        F.nanvl("fetthalt_muskel", F.lit(None).cast("double")).alias("fat_percentage"),
    )
    samples = service.select(*sheet.columns).unionByName(sheet)
    return impute_fat(samples)
