"""The daily load: raw yearly files to checked gold, one stage after another.

Stages run in order (ingestion, transform, load, quality) and each appends
one row to the run log. A failing stage is logged with ``ok`` false and ends
the run; later stages do not run. Every stage only adds what is new, so a
second run over the same input lands, stores and loads nothing.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.model import CONDITION_COLUMNS, FACT_MEASURES, LOCATION_KEY
from roadstar.operators.cleaning import POSITION
from roadstar.plans.incremental import fact_natural_values
from roadstar.plans.inputs import read_input
from roadstar.plans.sources import land_lines
from roadstar.plans.stages import (
    QualityGateError,
    enforce_quality,
    load_star,
    quality_checks,
    run_stage,
    transform_run,
)
from roadstar.session import run_folder
from roadstar.sources.files import read_lines, split_header
from roadstar.sources.messages import conform_records
from roadstar.sources.records import join_quoted_lines
from roadstar.warehouse import Warehouse


def bronze_records(wh: Warehouse, above: int = 0) -> DataFrame:
    """Bronze documents with an id beyond ``above``, with the 29 columns bound by normalized key."""
    bronze = wh.read("bronze").where(F.col("id") > above).select(*POSITION, F.from_json("raw_data", "map<string,string>").alias("fields"))
    return conform_records(bronze, POSITION)


def transform_new(wh: Warehouse, run_id: str) -> int:
    """Clean the documents landed since the last transform, and snapshot the rows it stored."""
    done, newest = wh.max_value("transform_state", "max_bronze_id"), wh.max_value("bronze", "id")
    if newest <= done:
        return 0
    stored = transform_run(wh, bronze_records(wh, above=done), run_id).stored
    wh.append("transform_state", wh.spark.createDataFrame([(run_id, newest)], wh.schema("transform_state")))
    return stored


def run_daily(
    wh: Warehouse,
    lines: DataFrame,
    files: DataFrame,
    run_id: str | None = None,
    raise_on_failure: bool = True,
    years: list[int] | None = None,
    max_records: int | None = None,
) -> str:
    """Run every stage once; returns the run id. Raises if a stage fails.

    ``years`` limits ingestion to those yearly files (default: every file in
    the catalogue) and ``max_records`` to the first rows of each file.
    """
    run_id = run_id or uuid.uuid4().hex

    stage = partial(run_stage, wh, run_id)
    stage("ingestion", lambda: (land_lines(wh, lines, files, years, max_records), True))
    stage("transform", lambda: (transform_new(wh, run_id), True))
    stage("load", lambda: (load_star(wh, run_id).facts, True))

    results = []

    def quality():
        results.extend(quality_checks(wh).collect())
        failed = sum(1 for r in results if not r["passed"])
        return failed, failed == 0

    if not stage("quality", quality) and raise_on_failure:
        enforce_quality(results)
    return run_id


def run_daily_from_files(
    wh: Warehouse, paths: list[str] | str, years: list[int] | None = None, **options
) -> str:
    """The daily load straight from yearly CSV files in storage.

    Quoted fields may hold line breaks; a record's position is the number of
    its first line. The files are read and numbered once.
    """
    scratch = wh.scratch("lines")
    join_quoted_lines(read_lines(wh.spark, paths)).write.parquet(scratch)
    lines, files = split_header(wh.spark.read.parquet(scratch), years)
    try:
        return run_daily(wh, lines, files, years=years, **options)
    finally:
        wh.remove_scratch(scratch)


def run_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run log rows of one daily load over the raw yearly files.

    A failed quality gate is reported in its row (``ok`` false) rather than
    raised, so the rows of the run can be returned.
    """
    wh = Warehouse(spark, run_folder(spark, "run_daily_load"))
    lines, files = read_input(spark, data_dir, "csv_lines"), read_input(spark, data_dir, "source_files")
    run_id = run_daily(wh, lines, files, raise_on_failure=False)
    return wh.read("run_log").where(F.col("run_id") == run_id).select("stage", "rows", "ok", "duration_s", "finished_at")


def load_star_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts by position, loaded from the lines of every yearly file by way of bronze and silver."""
    wh = Warehouse(spark, run_folder(spark, "load_star_from_bronze"))
    land_lines(wh, read_input(spark, data_dir, "csv_lines"), read_input(spark, data_dir, "source_files"))
    transform_new(wh, "first")
    load_star(wh, "first")
    conditions = wh.read("dim_condicao")
    facts = fact_natural_values(wh, keep=["sk_acidente", "sk_condicao", "horario"]).join(conditions, "sk_condicao", "left")
    return facts.select(*POSITION, "sk_acidente", "data_completa", *LOCATION_KEY, "causa_acidente", "tipo_acidente",
                        *CONDITION_COLUMNS, "horario", *FACT_MEASURES)


__all__ = ["QualityGateError", "bronze_records", "load_star_from_bronze", "run_daily", "run_daily_from_files", "run_daily_load"]
