"""Exactly-once micro-batch output and readers of what the streams maintain.

Every stream writes its micro-batch output under ``<sink>/<name>/batch_id=N``
with overwrite.  Structured Streaming replays an unfinished batch with the
same id after a restart, so the replay replaces its own earlier attempt and
no row is lost or landed twice.  Readers rebuild the current state from the
batch folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(df: DataFrame, sink: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{sink}/{name}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, sink: str, name: str, schema: T.StructType) -> DataFrame:
    """All batch outputs of one kind, with their ``batch_id``; empty when none yet."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).option("basePath", f"{sink}/{name}").parquet(f"{sink}/{name}/batch_id=*")
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return spark.createDataFrame([], full)
        raise


def latest_by_batch(updates: DataFrame, keys: list[str]) -> DataFrame:
    """For update-mode outputs: the row of the latest batch per key."""
    others = [c for c in updates.columns if c not in keys and c != "batch_id"]
    picked = updates.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("__r"))
    return picked.select(*keys, *[F.col(f"__r.{c}").alias(c) for c in others])
