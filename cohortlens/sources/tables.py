"""The stored tables of the app, one Parquet dataset per table in a folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("learners", "activity_logs", "learner_updates", "outcomes", "app_structure")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table.  Scans are lazy, so column pruning and filters reach Parquet."""
    return spark.read.parquet(table_path(folder, name))


@dataclass
class Tables:
    """Lazy handles on the stored tables of one folder."""

    spark: SparkSession
    folder: str

    @property
    def learners(self) -> DataFrame:
        return read_table(self.spark, self.folder, "learners")

    @property
    def logs(self) -> DataFrame:
        return read_table(self.spark, self.folder, "activity_logs")

    @property
    def learner_updates(self) -> DataFrame:
        return read_table(self.spark, self.folder, "learner_updates")

    @property
    def outcomes(self) -> DataFrame:
        return read_table(self.spark, self.folder, "outcomes")

    @property
    def app_structure(self) -> DataFrame:
        return read_table(self.spark, self.folder, "app_structure")
