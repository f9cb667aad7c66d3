"""Access to a folder of input tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coastharm.schemas import target_from_table


class Tables:
    """Lazy readers for the tables of one delivery folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def features(self) -> DataFrame:
        """Delivered measurement features, one row per delivered feature."""
        return self.read("analysis_results")

    @property
    def lookup(self) -> DataFrame:
        return self.read("substance_lookup")

    @property
    def factors(self) -> DataFrame:
        return self.read("tissue_factors")

    @property
    def fish_sheet(self) -> DataFrame:
        return self.read("fish_sheet")

    @property
    def pages(self) -> DataFrame:
        return self.read("result_pages")

    @property
    def workbooks(self) -> DataFrame:
        return self.read("workbook_files")

    def target(self) -> list[tuple[str, str]]:
        """The output schema from ``target_columns``."""
        return target_from_table(self.read("target_columns"))
