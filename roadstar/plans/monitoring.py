"""Jobs that report on runs: layer counts, rejects, stage durations.

Each function takes a Spark session and the folder holding the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.operators import metrics
from roadstar.plans.inputs import read_input
from roadstar.plans.sources import land_rows
from roadstar.plans.star import star_warehouse


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per layer after one full run: bronze per year and in total, silver, fact."""
    wh = star_warehouse(spark, data_dir, "layer_counts")
    land_rows(wh, read_input(spark, data_dir, "accident_rows"))
    bronze = wh.read("bronze").select(F.regexp_extract("source_file", r"(\d{4})", 1).alias("source_year"))
    per_year = bronze.groupBy("source_year").agg(F.count(F.lit(1)).alias("row_count"))
    total = bronze.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(None).cast("string").alias("source_year"), "row_count"
    )
    silver = wh.read("silver").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("silver").alias("layer"), F.lit(None).cast("string").alias("source_year"), "row_count"
    )
    fact = wh.read("fato_acidente").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("fact").alias("layer"), F.lit(None).cast("string").alias("source_year"), "row_count"
    )
    bronze_rows = per_year.unionByName(total).select(F.lit("bronze").alias("layer"), "source_year", "row_count")
    return bronze_rows.unionByName(silver).unionByName(fact).select(
        "layer", "source_year", F.col("row_count").cast("long")
    )


def error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded rejects by stage and type, with a total per stage."""
    return metrics.error_counts(read_input(spark, data_dir, "reject_log"))


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative histogram of stage durations per stage."""
    return metrics.stage_durations(read_input(spark, data_dir, "run_log"))


def last_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest successful finish of each stage."""
    return metrics.last_success(read_input(spark, data_dir, "run_log"))


def stage_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and tail durations of each stage."""
    return metrics.stage_duration_quantiles(read_input(spark, data_dir, "run_log"))
