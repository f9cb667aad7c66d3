"""Assessments over staged measurements: limits, tissues, sums, site contrasts and trend maps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coastharm.functions import vocab
from coastharm.operators.joins import null_safe_left_join
from coastharm.operators.measures import normalize_to_lipid
from coastharm.operators.nearest import nearest_other
from coastharm.operators.stats import annual_medians, group_median, trends

WET_UNIT = "ng.g-1.ww-1"
#: What a value in each lipid-based unit is multiplied by to give ng per g lipid.
NANOGRAMS_PER_GRAM_LIPID = {"ng.g-1.lw-1": 1.0, "ug.g-1.lw-1": 1000.0, "pg.g-1.lw-1": 0.001}
INDICATOR_PCBS = ("CB28", "CB52", "CB101", "CB118", "CB138", "CB153", "CB180")
CONTAMINATED_SITES = ("Impacted", "Point source", "Industrial harbour")
REFERENCE_SITE = "Reference"


def lipid_normalized(staged: DataFrame, covariates: DataFrame, groups: Sequence[str] = ("BFRs", "PCBs")) -> DataFrame:
    """Wet-weight values of the groups on a lipid basis, by their sample's fat.

    Wet-weight rows whose sample has no fat above zero go; rows in other units
    stay as they are.
    """
    rows = staged.where(F.col("substance_group").isin(*groups)).withColumns(
        {"unit": vocab.unit_label("enhet"), "is_censored": vocab.censored_from_flag("matvstd")}
    )
    rows = null_safe_left_join(rows, covariates.select("sample_ID", "fat_percentage"), "sample_ID")
    wet = F.col("unit").eqNullSafe(F.lit(WET_UNIT))
    return normalize_to_lipid(rows.where(~wet | F.coalesce(F.col("fat_percentage") > 0, F.lit(False))), groups)


def indicator_pcb_sums(lipid_rows: DataFrame) -> DataFrame:
    """Sum of the indicator PCBs of each specimen and organ, in ng per g lipid.

    Repeated results of a congener are averaged.  The lower sum takes censored
    values as 0, the upper sum as reported.
    """
    amount = F.col("value") * vocab.map_lookup("unit", NANOGRAMS_PER_GRAM_LIPID)
    rows = lipid_rows.where(
        F.col("contaminant").isin(*INDICATOR_PCBS)
        & F.col("unit").isin(*NANOGRAMS_PER_GRAM_LIPID)
        & F.col("specimen_ID").isNotNull()
        & (F.col("value") > 0)
    ).withColumn("amount", amount)
    congeners = rows.groupBy("specimen_ID", "organ", "contaminant").agg(
        F.avg("amount").alias("upper"),
        F.avg(F.when(F.col("is_censored"), 0.0).otherwise(F.col("amount"))).alias("lower"),
        F.max("is_censored").alias("censored"),
    )
    return congeners.groupBy("specimen_ID", "organ").agg(
        F.count(F.lit(1)).cast("int").alias("congeners"),
        F.count_if("censored").cast("int").alias("censored_congeners"),
        F.sum("lower").alias("lower_sum"),
        F.sum("upper").alias("upper_sum"),
    )


def detection_limit_history(rows: DataFrame) -> DataFrame:
    """Reported limits of censored results by substance, site type and year.

    ``rows`` are contaminant rows with a unit.  A result flagged as lying
    between the two limits reports neither, so it is left out.
    """
    series = ["contaminant_code_SGU", "contaminant", "laboratory", "unit", "LOQ_LOD"]
    limits = rows.where((F.col("value") > 0) & F.col("matvstd").isin("q", "b")).withColumns(
        {"laboratory": vocab.site_type("laboratory"), "LOQ_LOD": vocab.loq_lod_label("matvstd")}
    )
    medians = group_median(limits, [*series, "year"], "value", "median_limit", "n", ("min_limit", "max_limit"))
    earlier = F.lag("median_limit").over(Window.partitionBy(*series).orderBy("year"))
    return medians.select(
        *series, "year", "n", "min_limit", "median_limit", "max_limit", earlier.alias("previous_median_limit")
    )


def specimen_tissue_coverage(staged: DataFrame, group: str = "PFAS") -> DataFrame:
    """Specimens measured in liver, muscle or both, by species, year and substance.

    A usable pair has an uncensored value above zero in both tissues, in one unit.
    """
    keys = ["species_EN", "year", "contaminant"]
    rows = staged.where((F.col("substance_group") == group) & F.col("specimen_ID").isNotNull()).withColumns(
        {"species_EN": vocab.species_english("art"), "unit": vocab.unit_label("enhet")}
    )
    liver, muscle = F.col("organ").eqNullSafe(F.lit("LEVER")), F.col("organ").eqNullSafe(F.lit("MUSKEL"))
    measured = F.col("matvstd").isNull() & (F.col("value") > 0)
    specimens = rows.groupBy(*keys, "specimen_ID").agg(
        F.max(liver).alias("in_liver"),
        F.max(muscle).alias("in_muscle"),
        F.arrays_overlap(
            F.collect_set(F.when(liver & measured, F.col("unit"))), F.collect_set(F.when(muscle & measured, F.col("unit")))
        ).alias("usable"),
    )
    return specimens.groupBy(*keys).agg(
        F.count_if("in_liver").alias("liver"),
        F.count_if("in_muscle").alias("muscle"),
        F.count_if(F.col("in_liver") & F.col("in_muscle")).alias("both"),
        F.count_if("usable").alias("usable_pairs"),
    )


def site_type_contrast(rows: DataFrame) -> DataFrame:
    """Median level of each site type beside that of reference sites.

    ``rows`` are contaminant rows with a unit.  A station's level is its median
    value, so stations weigh the same however often they were sampled.
    """
    kind = ["contaminant", "species_EN", "organ", "unit"]
    typed = rows.withColumns(
        {"laboratory": vocab.site_type("laboratory"), "species_EN": vocab.species_english("art")}
    ).where(F.col("laboratory").isNotNull())
    stations = group_median(typed, [*kind, "laboratory", "station_code_SGU"], "value", "level")
    levels = group_median(stations, [*kind, "laboratory"], "level", "median_value", "stations")
    # One row for each site type, so these windows stay small.
    same = Window.partitionBy(*kind)
    reference = F.col("laboratory") == REFERENCE_SITE
    levels = levels.withColumns(
        {
            "reference_stations": F.coalesce(F.max(F.when(reference, F.col("stations"))).over(same), F.lit(0).cast("bigint")),
            "reference_median": F.max(F.when(reference, F.col("median_value"))).over(same),
        }
    )
    return levels.where(~reference).select(
        *kind, "laboratory", "stations", "median_value", "reference_stations", "reference_median",
        F.when(F.col("reference_median") > 0, F.col("median_value") / F.col("reference_median")).alias("ratio"),
    )


def station_trend_summary(rows: DataFrame, positions: DataFrame, series: Sequence[str]) -> DataFrame:
    """Trend of every series with its station's position; ``is_latest`` marks one for each contaminant."""
    found = trends(annual_medians(rows, series), series)
    order = Window.partitionBy("station_code_SGU", "contaminant").orderBy(
        F.desc("last_year"), F.desc("n_years"), F.asc_nulls_first("organ"), F.asc_nulls_first("unit")
    )
    found = found.withColumn("is_latest", F.row_number().over(order) == 1)
    return found.join(positions, "station_code_SGU", "left").select(
        "station_code_SGU", "latitude", "longitude", "contaminant", "organ", "unit",
        "n_years", "last_year", "slope", "tau", "is_latest",
    )


def nearest_reference_station(features: DataFrame) -> DataFrame:
    """For each contaminated station and species the nearest reference station that has the species.

    ``features`` are in-scope features; those without station or position are ignored.
    """
    rows = features.where(
        F.col("nationellt_provplatsid").isNotNull() & F.col("e").isNotNull() & F.col("n").isNotNull()
    ).select(
        F.col("nationellt_provplatsid").alias("station_code_SGU"),
        vocab.species_english("art").alias("species_EN"),
        vocab.site_type("provplatstyp").alias("site"),
        "e",
        "n",
    ).distinct()
    positions = (
        rows.select("station_code_SGU", "e", "n").distinct()
        .groupBy("station_code_SGU").agg(F.avg("e").alias("x"), F.avg("n").alias("y"))
    )
    kinds = rows.groupBy("station_code_SGU", "species_EN").agg(
        F.coalesce(F.max(F.col("site").isin(*CONTAMINATED_SITES)), F.lit(False)).alias("contaminated"),
        F.coalesce(F.max(F.col("site") == REFERENCE_SITE), F.lit(False)).alias("reference"),
    ).join(positions, "station_code_SGU")
    found = nearest_other(kinds.where("contaminated"), kinds.where("reference"), "species_EN", "station_code_SGU")
    return found.select(
        "station_code_SGU", "species_EN", F.col("nearest").alias("reference_station"), F.col("distance").alias("distance_m")
    )
