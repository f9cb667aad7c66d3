"""Tables for studies of biological effects: profiles, mixtures, polluted sites, sources and losses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coastharm.functions import vocab
from coastharm.operators.filters import BIOLOGICAL_GROUP, DEFAULT_SCOPE, EXCLUDED_PURPOSES
from coastharm.operators.stats import group_median

KIND = ["contaminant", "species_EN", "organ", "unit"]
#: What a value is multiplied by to give ng per g; the part after the dash names the basis.
NANOGRAMS = {"ug.g-1": 1000.0, "pg.g-1": 0.001, "ng.g-1": 1.0}


def lead(value: str, group: WindowSpec) -> Column:
    """How many more of the group's rows lie below a row's value than above it."""
    ordered = group.orderBy(value)
    peers = F.count(F.lit(1)).over(ordered.rangeBetween(Window.currentRow, Window.currentRow))
    return 2 * (F.rank().over(ordered) - 1) + peers - F.count(F.lit(1)).over(group)


def only_value(least: str, greatest: str) -> Column:
    """The one value between a group's least and greatest; NULL when there are several or none."""
    return F.when(F.min(least) == F.max(greatest), F.min(least))


def specimen_profiles(rows: DataFrame, biological: DataFrame) -> DataFrame:
    """One row per specimen with its contaminants and biological measures.

    Lists have an entry for each substance, organ and unit, so their length does
    not grow with the number of measurements.  A median is over one specimen's values
    of one substance, which are few.
    """
    rows = rows.where(F.col("specimen_ID").isNotNull() & F.col("unit").isNotNull() & ~F.isnan("value"))
    facts = ["station_code_SGU", "date", "species_EN", "sex"]
    ends = [end(name).alias(f"{end.__name__}_{name}") for name in facts for end in (F.min, F.max)]
    levels = rows.groupBy("specimen_ID", "contaminant", "organ", "unit").agg(
        F.median("value").alias("value"), F.max("is_censored").alias("is_censored"), *ends
    )
    specimens = levels.groupBy("specimen_ID").agg(
        *[only_value(f"min_{name}", f"max_{name}").alias(name) for name in facts],
        F.sort_array(F.collect_list(F.struct("contaminant", "organ", "unit", "value", "is_censored"))).alias("contaminants"),
    )
    measures = biological.where(F.col("specimen_ID").isNotNull()).groupBy("specimen_ID", "contaminant").agg(F.median("value").alias("value"))
    biology = measures.groupBy("specimen_ID").agg(
        F.sort_array(F.collect_list(F.struct(F.col("contaminant").alias("name"), "value"))).alias("biology")
    )
    return specimens.join(biology, "specimen_ID", "left").select(
        "specimen_ID", *facts, F.coalesce("biology", F.array().cast(biology.schema["biology"].dataType)).alias("biology"), "contaminants"
    )


def contaminant_correlations(rows: DataFrame, least_specimens: int = 10) -> DataFrame:
    """Spearman's rank correlation of every two contaminants over the specimens that have both.

    ``rows`` are contaminant rows with a unit.  Pairs are made inside one specimen's
    list of levels, which is as short as the list of substances.
    """
    rows = rows.where(F.col("specimen_ID").isNotNull() & (F.abs("value") < float("inf"))).withColumn("species_EN", vocab.species_english("art"))
    levels = group_median(rows, [*KIND, "specimen_ID"], "value", "level")
    listed = levels.groupBy("species_EN", "organ", "specimen_ID").agg(F.collect_list(F.struct("contaminant", "unit", "level")).alias("levels"))
    firsts = listed.select("species_EN", "organ", "levels", F.explode("levels").alias("a"))
    later = F.filter("levels", lambda b: b["contaminant"] > F.col("a.contaminant"))
    pairs = firsts.select("species_EN", "organ", "a", F.explode(later).alias("b")).select(
        "species_EN", "organ",
        *[F.col(f"{side}.{name}").alias(f"{name}_{i}") for i, side in enumerate("ab", 1) for name in ("contaminant", "unit", "level")],
    )
    keys = ["species_EN", "organ", "contaminant_1", "unit_1", "contaminant_2", "unit_2"]
    same = Window.partitionBy(*keys)
    # A row's lead is twice the distance of its mean rank from the middle one.
    ranked = pairs.select(*keys, lead("level_1", same).cast("double").alias("x"), lead("level_2", same).cast("double").alias("y"))
    spread = F.sqrt(F.sum(F.col("x") * F.col("x"))) * F.sqrt(F.sum(F.col("y") * F.col("y")))
    return (
        ranked.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("specimens"), F.sum(F.col("x") * F.col("y")).alias("common"), spread.alias("spread"))
        .where(F.col("specimens") >= least_specimens)
        .select(*keys, "specimens", F.when(F.col("spread") > 0, F.round(F.col("common") / F.col("spread"), 6) + 0.0).alias("rho"))
    )


def station_pollution_score(rows: DataFrame, least_stations: int = 5) -> DataFrame:
    """Mean standing of each station among the others, from 0 (always lowest) to 1 (always highest).

    ``rows`` are contaminant rows with a unit.  Every contaminant weighs the same,
    in however many species, organs and units it was measured.
    """
    rows = rows.where(F.col("station_code_SGU").isNotNull()).withColumn("species_EN", vocab.species_english("art"))
    levels = group_median(rows, [*KIND, "station_code_SGU"], "value", "level")
    same = Window.partitionBy(*KIND)  # a row for each station
    others = F.count(F.lit(1)).over(same) - 1
    standings = levels.select("station_code_SGU", "contaminant", others.alias("others"), lead("level", same).alias("lead")).where(
        F.col("others") >= least_stations - 1
    )
    # The lead over all others runs from -1 to 1.
    standing = (F.col("lead") / F.col("others") + 1) / 2
    return (
        standings.groupBy("station_code_SGU", "contaminant").agg(F.avg(standing).alias("standing"))
        .groupBy("station_code_SGU").agg(F.count(F.lit(1)).alias("contaminants"), F.avg("standing").alias("score"))
    )


def in_nanograms(rows: DataFrame) -> DataFrame:
    """Values per gram in ng, whatever their prefix; other units stay."""
    prefix = F.substring("unit", 1, 6)
    factor = F.coalesce(vocab.map_lookup(prefix, NANOGRAMS), F.lit(1.0))
    unit = F.when(prefix.isin(*NANOGRAMS), F.concat(F.lit("ng.g-1"), F.substring("unit", 7, 100))).otherwise(F.col("unit"))
    return rows.withColumns({"value": F.col("value") * factor, "unit": unit})


def compare_sources(city: DataFrame, regional: DataFrame) -> DataFrame:
    """Yearly median levels of two harmonised sources side by side."""
    keys = ["contaminant", "organ", "unit", "year"]
    both = city.select(*keys, "value", F.lit("city").alias("source")).unionByName(regional.select(*keys, "value", F.lit("regional").alias("source")))
    both = in_nanograms(both.where(F.col("year").isNotNull() & F.col("unit").isNotNull() & ~F.isnan("value")))
    medians = group_median(both, [*keys, "source"], "value", "median", "n")
    of = lambda name, source: F.max(F.when(F.col("source") == source, F.col(name)))
    return medians.groupBy(*keys).agg(
        F.coalesce(of("n", "city"), F.lit(0).cast("bigint")).alias("city_rows"),
        F.coalesce(of("n", "regional"), F.lit(0).cast("bigint")).alias("regional_rows"),
        of("median", "city").alias("city_median"),
        of("median", "regional").alias("regional_median"),
    ).withColumn("ratio", F.when(F.col("regional_median") > 0, F.col("city_median") / F.col("regional_median")))


def harmonization_losses(features: DataFrame, lookup: DataFrame, factors: DataFrame) -> DataFrame:
    """Where the delivered rows of each substance end: in the long table, or at which step they are lost.

    ``factors`` are in long form.  Lookup and factors become one row for each code,
    so a repeated entry never counts a delivered row twice.
    """
    convertible = lookup.join(factors, "contaminant").groupBy("UNIK_PARAMETERKOD").agg(F.collect_set("species_EN").alias("with_factor"))
    codes = (
        lookup.groupBy("UNIK_PARAMETERKOD").agg(F.min("substance_group").alias("substance_group"))
        .join(convertible, "UNIK_PARAMETERKOD", "left")
        .withColumnRenamed("UNIK_PARAMETERKOD", "ntlkemiparameterid")
        .withColumn("known", F.lit(True))
    )
    holds = lambda condition: F.coalesce(condition, F.lit(False))
    needs_factor = (F.col("substance_group") == "PFAS") & (vocab.organ_name("organ") == "Muscle")
    has_factor = holds(F.array_contains("with_factor", vocab.species_english("art")))
    outcome = (
        F.when(~holds(DEFAULT_SCOPE.predicate()), "out_of_scope")
        .when(~holds(~F.col("provtagningssyfte").isin(*EXCLUDED_PURPOSES)), "excluded_purpose")
        .when(F.col("matvardetal").isNull() | F.isnan("matvardetal"), "missing_value")
        .when(F.col("known").isNull(), "unknown_code")
        .when(F.col("substance_group") == BIOLOGICAL_GROUP, "biological")
        .when(holds(needs_factor) & ~has_factor, "no_tissue_factor")
        .otherwise("kept")
    )
    keys = ["ntlkemiparameterid", "outcome"]
    followed = features.join(codes, "ntlkemiparameterid", "left").withColumn("outcome", outcome)
    # Counted by specimen first, so that a code with many rows is spread over tasks.
    specimens = followed.groupBy(*keys, "provkodoriginal").agg(F.count(F.lit(1)).alias("rows"))
    counts = specimens.groupBy(*keys).agg(F.sum("rows").alias("rows"), F.count("provkodoriginal").alias("specimens"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("ntlkemiparameterid")))
