"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ("learners", "activity_logs", "learner_updates", "outcomes", "app_structure", "learner_documents")


def folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[8]")
        .appName("cohortlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        ckpt = str(tmp_path_factory.mktemp("checkpoints"))
        session.conf.set("spark.checkpoint.dir", ckpt)
        session.sparkContext.setCheckpointDir(ckpt)
    session.conf.set("cohortlens.output.dir", str(tmp_path_factory.mktemp("output")))
    yield session


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.10g}")
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    return v


def normalised(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(sql: str, table_folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(table_folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, result.fetchall()


def assert_same_rows(df, sql: str, table_folder: str):
    """The DataFrame holds exactly the rows (as a multiset) and columns the SQL returns."""
    cols, expected = duckdb_rows(sql, table_folder)
    assert df.columns == cols
    got = normalised(df.collect())
    want = normalised(expected)
    assert len(got) == len(want)
    assert got == want
