"""Structured Streaming jobs over arriving features and pages.

All jobs read a folder of Parquet (or any file source) as a stream, keep
their progress in a checkpoint location on shared storage and write each
micro-batch exactly once (see ``coastharm.streaming.sinks``).  None uses a
watermark: late rows, however late, still count, which the monitoring data
needs (rows arrive weeks late).  Only the fetch counts keep state, one row
per (fetch day, sampling year); the other streams land per-batch outputs
and combine them when read.

``trigger`` defaults to ``availableNow`` (process what is there, then stop),
which suits scheduled runs; pass ``{"processingTime": "5 minutes"}`` to run
continuously.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coastharm.functions import dates
from coastharm.functions.geo import reproject
from coastharm.operators.columns import conform_schema
from coastharm.operators.measures import convert_tissue
from coastharm.operators.filters import DEFAULT_SCOPE, DRY_WEIGHT_CODE, FAT_CODE, Scope, exclude_group, filter_scope
from coastharm.operators.reshape import unpivot_factors
from coastharm.plans import long as long_plan
from coastharm.schemas import DEFAULT_TARGET
from coastharm.session import setting
from coastharm.sources import pages as P
from coastharm.sources.versions import KeyedTable, commit, current_part, new_part
from coastharm.streaming.sinks import latest_by_batch, read_batches, write_batch


def _reader(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(source)


def _start(stream, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    w = stream.option("checkpointLocation", checkpoint).queryName(name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


# --- fetch counts ----------------------------------------------------------

FETCH_COUNT_KEYS = ["fetch_day", "sampling_year"]
#: Parts of the state, at most.  It has one small row per day and year, however many rows arrive,
#: and every part costs each micro-batch a task, a state file and an output file.
STATE_PARTS = 8


def fetch_counts_stream(rows: DataFrame) -> DataFrame:
    """Running count per UTC fetch day and sampling year (a stateful aggregate)."""
    return rows.groupBy(
        dates.utc_day("fetched_at").alias("fetch_day"),
        dates.year_of(dates.sampling_date("provtagningsdatum")).alias("sampling_year"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def start_fetch_counts(
    spark: SparkSession, source: str, schema: T.StructType, sink: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    counts = fetch_counts_stream(_reader(spark, source, schema, max_files_per_trigger))

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, "updates", batch_id)

    # The query keeps the number of shuffle partitions that it first started with.
    partitions = "spark.sql.shuffle.partitions"
    with setting(spark, partitions, min(STATE_PARTS, int(spark.conf.get(partitions)))):
        return _start(counts.writeStream.outputMode("update").foreachBatch(emit), checkpoint, trigger, "fetch_counts")


def read_fetch_counts(spark: SparkSession, sink: str) -> DataFrame:
    schema = T.StructType(
        [T.StructField("fetch_day", T.DateType()), T.StructField("sampling_year", T.IntegerType()), T.StructField("rows", T.LongType())]
    )
    return latest_by_batch(read_batches(spark, sink, "updates", schema), FETCH_COUNT_KEYS)


# --- upsert of features ----------------------------------------------------


def start_upsert(
    spark: SparkSession, source: str, schema: T.StructType, sink: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the table of current features: the latest version of every feature_id.

    Each micro-batch is merged into the table under its batch id, so a batch that
    is replayed after a stop changes nothing, and an older version that arrives
    later loses to the newer one.  No state store is used.
    """
    rows = _reader(spark, source, schema, max_files_per_trigger)
    table = KeyedTable(spark, sink, schema)

    def emit(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, f"batch{int(batch_id)}")

    return _start(rows.writeStream.foreachBatch(emit), checkpoint, trigger, "upsert_features")


def read_upserted(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """The current per-feature table."""
    return KeyedTable(spark, sink, schema).read()


# --- landing pages ---------------------------------------------------------


def start_land_pages(
    spark: SparkSession, source: str, sink: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Parse arriving pages into feature rows; quarantine unparseable 200 bodies."""
    pages = _reader(spark, source, P.RAW_PAGE_SCHEMA, max_files_per_trigger)

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(P.landed_rows(P.parse_pages(batch)), sink, "pages", batch_id)

    return _start(pages.writeStream.foreachBatch(emit), checkpoint, trigger, "land_pages")


def read_landed_pages(spark: SparkSession, sink: str) -> DataFrame:
    return P.landed_features(read_batches(spark, sink, "pages", P.LANDED_SCHEMA))


# --- harmonised long table -------------------------------------------------

_COVARIATE_PARTS = T.StructType(
    [
        T.StructField("sample_ID", T.StringType()),
        T.StructField("fat_sum", T.DoubleType()),
        T.StructField("fat_n", T.LongType()),
        T.StructField("dry_sum", T.DoubleType()),
        T.StructField("dry_n", T.LongType()),
    ]
)
_POINTS = T.StructType(
    [T.StructField("station_name", T.StringType()), T.StructField("e", T.DoubleType()), T.StructField("n", T.DoubleType())]
)


def start_harmonize_long(
    spark: SparkSession, source: str, schema: T.StructType, lookup: DataFrame, sink: str, checkpoint: str,
    scope: Scope = DEFAULT_SCOPE, trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the inputs of the harmonised long table incrementally.

    Each micro-batch lands three things, all proportional to the batch:
    its staged rows, its covariate partial sums per sample, and its
    in-scope grid positions.  Only rows in scope are held in memory for the
    three.  Sums and counts add up across batches and positions are
    de-duplicated when read, so late rows revise covariates and station
    positions of rows that arrived earlier.
    """
    rows = _reader(spark, source, schema, max_files_per_trigger)

    def emit(batch: DataFrame, batch_id: int) -> None:
        scoped = filter_scope(batch, scope).persist()
        staged = long_plan.stage_measurements(scoped, lookup, scope)
        write_batch(staged, sink, "staged", batch_id)
        cov = staged.where(F.col("contaminant_code_SGU").isin(FAT_CODE, DRY_WEIGHT_CODE))
        is_fat = F.col("contaminant_code_SGU") == FAT_CODE
        parts = cov.groupBy("sample_ID").agg(
            F.sum(F.when(is_fat, F.col("value"))).alias("fat_sum"),
            F.count(F.when(is_fat, F.col("value"))).alias("fat_n"),
            F.sum(F.when(~is_fat, F.col("value"))).alias("dry_sum"),
            F.count(F.when(~is_fat, F.col("value"))).alias("dry_n"),
        )
        write_batch(parts, sink, "covariates", batch_id)
        pts = (
            scoped.where(F.col("e").isNotNull() & F.col("n").isNotNull())
            .select(F.col("provplatsnamn").alias("station_name"), "e", "n")
            .distinct()
        )
        write_batch(pts, sink, "points", batch_id)
        scoped.unpersist()

    return _start(rows.writeStream.foreachBatch(emit), checkpoint, trigger, "harmonize_long")


def publish_harmonized_long(
    spark: SparkSession, sink: str, staged_schema: T.StructType, factors: DataFrame,
    target: Sequence[tuple[str, str]] = DEFAULT_TARGET,
) -> None:
    """Bring the maintained table up to date with every row received so far.

    Late rows change the covariates and positions of earlier ones, so the table is
    written anew from the landed parts and committed as a whole.  Run it after the
    stream, as often as readers need.
    """
    part = new_part("harmonized")
    _harmonized(spark, sink, staged_schema, factors, target).write.parquet(f"{sink}/table/{part}")
    commit(spark, f"{sink}/table", part)


def read_harmonized_long(spark: SparkSession, sink: str) -> DataFrame:
    """The maintained table as last published."""
    return spark.read.parquet(current_part(spark, f"{sink}/table"))


def _harmonized(
    spark: SparkSession, sink: str, staged_schema: T.StructType, factors: DataFrame, target: Sequence[tuple[str, str]]
) -> DataFrame:
    staged = read_batches(spark, sink, "staged", staged_schema).drop("batch_id")
    parts = read_batches(spark, sink, "covariates", _COVARIATE_PARTS)
    covariates = parts.groupBy("sample_ID").agg(
        F.try_divide(F.sum("fat_sum"), F.sum("fat_n")).alias("fat_percentage"),
        F.try_divide(F.sum("dry_sum"), F.sum("dry_n")).alias("dry_weight_percentage"),
    )
    points = read_batches(spark, sink, "points", _POINTS).drop("batch_id").distinct()
    positions = reproject(points, "e", "n").groupBy("station_name").agg(
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")
    )
    rows = long_plan.recode_measurements(exclude_group(staged))
    rows = long_plan.attach_sample_covariates(rows, covariates)
    rows = long_plan.attach_factors(rows, unpivot_factors(factors))
    rows = convert_tissue(rows)
    rows = long_plan.attach_station_positions(rows, positions)
    return conform_schema(rows.where(F.col("value").isNotNull()), target)


def staged_schema(spark: SparkSession, feature_schema: T.StructType, lookup: DataFrame) -> T.StructType:
    """Schema of the staged rows the harmonising stream lands."""
    empty = spark.createDataFrame([], feature_schema)
    return long_plan.stage_measurements(empty, lookup).schema
