"""Reading the landed input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from datetime import datetime, timezone

# Instant (UTC) that splits landed rows into two arrivals in the incremental jobs.
DEFAULT_CUTOFF = datetime(2021, 1, 1, tzinfo=timezone.utc)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
