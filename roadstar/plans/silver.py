"""Jobs that clean landed accident rows into the silver table.

Each function takes a Spark session and the folder holding the landed tables
and returns a DataFrame. Jobs that store data write into a new warehouse
folder under the session's shared checkpoint folder and return what they
stored, read back from there.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.functions import (
    clean_text as clean_text_expr,
    coerce_count,
    normalize_state as normalize_state_expr,
    parse_date as parse_date_expr,
    parse_decimal_comma as parse_decimal_expr,
    parse_time as parse_time_expr,
)
from roadstar.model import COUNT_COLUMNS, DECIMAL_COLUMNS, RAW_VALUE_COLUMNS, TEXT_COLUMNS
from roadstar.operators.cleaning import POSITION, apply_null_markers, distinct_positions
from roadstar.plans.inputs import read_input
from roadstar.plans.stages import store_silver
from roadstar.session import run_folder
from roadstar.warehouse import Warehouse


def landed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed accident rows, one per file position."""
    return distinct_positions(read_input(spark, data_dir, "accident_rows"))


def run_transform(wh: Warehouse, raw_rows: DataFrame, run_id: str | None = None, files: list[str] | None = None, arrived: Column | None = None):
    """Store new positions in silver and log the transform stage."""
    run_id = run_id or uuid.uuid4().hex
    start = time.time()
    result = store_silver(wh, raw_rows, files, arrived)
    wh.log_stage(run_id, "transform", result.stored, time.time() - start, True)
    return result


def silver_warehouse(spark: SparkSession, data_dir: str, label: str = "silver") -> Warehouse:
    """A new warehouse whose silver holds every landed position, cleaned."""
    wh = Warehouse(spark, run_folder(spark, label))
    landed = read_input(spark, data_dir, "accident_rows")
    files = [r[0] for r in landed.select("source_file").distinct().collect()]  # one per yearly file
    run_transform(wh, landed, files=files)
    return wh


def clean_rows_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows after cleaning every landed position once."""
    return silver_warehouse(spark, data_dir, "clean_rows_to_silver").read("silver")


def scan_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored silver rows with id and the 29 typed columns."""
    silver = silver_warehouse(spark, data_dir, "scan_silver").read("silver")
    return silver.drop("source_file", "source_row", "processed_at")


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text with the date it denotes, or null."""
    raw = read_input(spark, data_dir, "accident_rows").select(F.col("data_inversa").alias("raw"))
    return raw.where(F.col("raw").isNotNull()).distinct().select("raw", parse_date_expr("raw").alias("parsed"))


def parse_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct time text with its ``HH:mm:ss`` form, or null."""
    raw = read_input(spark, data_dir, "accident_rows").select(F.col("horario").alias("raw"))
    return raw.where(F.col("raw").isNotNull()).distinct().select("raw", parse_time_expr("raw").alias("parsed"))


def coerce_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct count text of the eight count columns with its integer."""
    rows = read_input(spark, data_dir, "accident_rows")
    values = rows.select(F.explode(F.array(*[F.col(c) for c in COUNT_COLUMNS])).alias("raw")).distinct()
    return values.select("raw", coerce_count("raw")["value"].alias("value"))


def parse_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct km and coordinate text with its decimal and overflow flag."""
    rows = read_input(spark, data_dir, "accident_rows")
    pairs = rows.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in DECIMAL_COLUMNS])
        ).alias("p")
    ).select("p.*").where(F.col("raw").isNotNull()).distinct()
    parsed = None
    for c, (p, s) in DECIMAL_COLUMNS.items():
        expr = parse_decimal_expr("raw", p, s)
        parsed = F.when(F.col("column_name") == c, expr) if parsed is None else parsed.when(F.col("column_name") == c, expr)
    return pairs.select("column_name", "raw", parsed.alias("_p")).select(
        "column_name", "raw", F.col("_p.value").cast("decimal(20,8)").alias("value"), F.col("_p.overflow").alias("overflow")
    )


def normalize_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct state text, null included, with its normalized code."""
    raw = read_input(spark, data_dir, "accident_rows").select(F.col("uf").alias("raw")).distinct()
    return raw.select("raw", normalize_state_expr("raw").alias("uf"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct non-null value of the 16 text columns, cleaned."""
    rows = read_input(spark, data_dir, "accident_rows")
    pairs = rows.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in TEXT_COLUMNS])
        ).alias("p")
    ).select("p.*").where(F.col("raw").isNotNull()).distinct()
    return pairs.select("column_name", "raw", clean_text_expr("raw").alias("cleaned"))


def null_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed position with missing-value tokens turned into nulls."""
    rows = landed_positions(spark, data_dir).select(*POSITION, *RAW_VALUE_COLUMNS)
    return apply_null_markers(rows, RAW_VALUE_COLUMNS)


def drop_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions set aside because their date does not parse."""
    wh = silver_warehouse(spark, data_dir, "drop_undated")
    rejects = wh.read("rejects").where((F.col("stage") == "transform") & (F.col("error_type") == "no_date"))
    return rejects.select(
        *POSITION, F.get_json_object("payload", "$.data_inversa").alias("raw_date")
    )
