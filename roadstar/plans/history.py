"""Every version of each accident, with the time during which it held."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar.model import EXPECTED_COLUMNS
from roadstar.operators.cleaning import OK, POSITION, clean_records
from roadstar.plans.inputs import read_input
from roadstar.plans.stages import batch_files
from roadstar.session import run_folder
from roadstar.warehouse import Warehouse

VERSION = [*POSITION, "corrected", "valid_from"]


def record_versions(wh: Warehouse, rows: DataFrame, since: str, corrected: bool) -> int:
    """Clean delivered rows and add those not stored yet to the versions; returns how many were new.

    ``since`` names the column with the time from which a row holds, and
    ``corrected`` tells corrections from first deliveries. Rows that fail
    cleaning are stored too, since they end the version before them.
    """
    named = rows.select(*POSITION, F.lit(corrected).alias("corrected"), F.col(since).alias("valid_from"), *EXPECTED_COLUMNS)
    known = wh.read_files("accident_versions", batch_files(rows)).select(*VERSION)
    fresh = named.dropDuplicates(VERSION).join(known, VERSION, "left_anti")
    return wh.append("accident_versions", clean_records(fresh, keep_raw=False), sort_by=[*POSITION, "valid_from"])


def accident_versions(wh: Warehouse) -> DataFrame:
    """One row per position and period in which its cleaned values did not change.

    ``valid_to`` is null for what still holds. A first delivery that arrived
    no earlier than a correction of its position never held. A period in
    which a position had no valid row is a gap.
    """
    position = Window.partitionBy(*POSITION)
    in_order = position.orderBy("valid_from")
    corrected_at = F.min(F.when(F.col("corrected"), F.col("valid_from"))).over(position)
    held = wh.read("accident_versions").withColumn("corrected_at", corrected_at).where(
        F.col("corrected") | F.col("corrected_at").isNull() | (F.col("valid_from") < F.col("corrected_at")))
    # Inside a struct null equals null.
    values = F.when(F.col("outcome") == OK, F.struct(*EXPECTED_COLUMNS))
    goes_on = F.coalesce(values == F.lag(values).over(in_order), F.lit(False))
    periods = held.withColumn("goes_on", goes_on).where(~F.col("goes_on")).withColumn("valid_to", F.lead("valid_from").over(in_order))
    return periods.where(F.col("outcome") == OK).select(*POSITION, "valid_from", "valid_to", *EXPECTED_COLUMNS)


def silver_as_of(wh: Warehouse, instant: datetime) -> DataFrame:
    """The accidents as they stood at an instant."""
    at = F.lit(instant)
    return accident_versions(wh).where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def accident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions after the first delivery of every yearly file and the corrections that followed."""
    wh = Warehouse(spark, run_folder(spark, "accident_history"))
    record_versions(wh, read_input(spark, data_dir, "accident_rows"), "ingested_at", corrected=False)
    record_versions(wh, read_input(spark, data_dir, "corrected_rows"), "delivered_at", corrected=True)
    return accident_versions(wh)
