"""Small tables that one run of an operator writes and reads again."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from coastharm.session import work_dir


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """A new shared folder for tables that only the enclosed steps read; it is removed after them."""
    folder = work_dir(spark, "scratch")
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def written(rows: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to the cluster's shared folder and return the written table.

    Later steps then start from files that outlive lost executors, and every
    one of them sees the same rows.  ``folder`` is a ``scratch_folder`` for a
    table that nothing returned to the caller reads; names are unique in it.
    """
    spark = rows.sparkSession
    path = f"{folder}/{name}" if folder else work_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
