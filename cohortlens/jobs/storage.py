"""Where jobs write, how they stage results, and how they replace tables.

Written tables go under the ``cohortlens.output.dir`` setting (else the
session's warehouse folder).  A table is a folder of versions: each write adds
a new ``version=<id>`` folder (ids sort in write order) and, once that write
has committed, appends one row to the table's ``commits`` log.  Readers take
the latest logged version.  Replacing a table therefore never deletes
anything, readers never see a half-written table (empty tables included), and
a failed write leaves the previous version current.  Old versions stay until
an operator removes them.

Jobs that validate their input first materialise it in the cluster's
checkpoint folder (``spark.checkpoint.dir``) with a reliable ``checkpoint()``,
so the written version comes from finished rows instead of a recomputation.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OUTPUT_SETTING = "cohortlens.output.dir"


def output_root(spark: SparkSession) -> str:
    """Folder for written tables: the ``cohortlens.output.dir`` setting, else the warehouse."""
    configured = spark.conf.get(OUTPUT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/cohortlens"


def table_location(spark: SparkSession, name: str) -> str:
    """Default location of a named output table."""
    return f"{output_root(spark)}/{name}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the output root."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def staged(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once, in the cluster's checkpoint folder when one is configured.

    Without a configured checkpoint folder the rows are written to a fresh
    run folder under the output root and read back.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
    if sc.getCheckpointDir() is not None:
        return df.checkpoint(eager=True)
    path = run_folder(spark, "_staging")
    df.write.parquet(path)
    return spark.read.parquet(path)


VERSION = "version"
COMMITS = "commits"


def new_version() -> str:
    """A version id that sorts after every earlier one: UTC time, then a random suffix."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the latest committed version of the table at ``path``, or None."""
    base = path.rstrip("/")
    try:
        latest = spark.read.parquet(f"{base}/{COMMITS}").agg(F.max(VERSION)).first()[0]
    except AnalysisException:
        return None
    return f"{base}/{VERSION}={latest}" if latest else None


def read_current(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | str | None = None
) -> DataFrame:
    """The latest committed version of the table at ``path``."""
    folder = current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no committed version of the table at {path}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(folder)


def write_version(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` to a new ``version=<id>`` folder under ``path``; returns the folder.

    Nothing existing is touched.  Without a commit-log entry the version is not
    current for :func:`read_current`; datasets read with partition discovery
    (``version`` becomes a column) can use it directly.
    """
    folder = f"{path.rstrip('/')}/{VERSION}={new_version()}"
    df.write.format(fmt).partitionBy(*partition_by).save(folder)
    return folder


def replace_tables(tables: dict[str, DataFrame], fmt: str = "parquet") -> dict[str, int]:
    """Make each value the current version of the table at its path; returns the rows written.

    Rows go to new version folders, so nothing of an earlier version is touched.
    A version becomes current when its row is appended to the commit log of its
    table, which happens after all tables have been written: when one of them
    fails, every table stays as it was.  Counts are read back from the written
    files (Parquet answers them from file footers); ``DataFrame.observe`` would
    avoid the read, but an observed session cannot be serialised into the
    closures of Spark ML models trained later in the same session.
    """
    folders, rows = {}, {}
    for path, df in tables.items():
        folders[path] = write_version(df, path, fmt)
        rows[path] = df.sparkSession.read.format(fmt).schema(df.schema).load(folders[path]).count()
    for path, df in tables.items():
        version = folders[path].rsplit(f"/{VERSION}=", 1)[1]
        commit = df.sparkSession.createDataFrame([(version, rows[path])], f"{VERSION} string, rows_written bigint")
        commit.write.mode("append").parquet(f"{path.rstrip('/')}/{COMMITS}")
    return rows


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Make ``df`` the current version of the table at ``path``; returns the rows written."""
    return replace_tables({path: df}, fmt)[path]
