"""Jobs that change what is stored: corrected deliveries, set-aside rows and lost tables.

Each function takes a Spark session or a warehouse; those with a data folder
return what the job stored.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar.model import EXPECTED_COLUMNS
from roadstar.operators.cleaning import NO_DATE, OK, OVERFLOW, POSITION, clean_records, join_texts, split_texts
from roadstar.operators.dimensions import DIMENSIONS
from roadstar.operators.keys import assign_dense_keys
from roadstar.operators.star import attach_keys, broadcast_if_small, project_fact
from roadstar.plans.incremental import fact_natural_values
from roadstar.plans.inputs import read_input
from roadstar.plans.silver import silver_warehouse
from roadstar.plans.stages import (
    batch_files,
    extend_dimensions,
    load_star,
    refresh_summaries,
    reject_rows,
    restore_silver,
    transform_run,
)
from roadstar.plans.star import star_warehouse
from roadstar.session import run_folder, write_settings
from roadstar.warehouse import Warehouse


# Corrected deliveries -------------------------------------------------------------

def pending_corrections(wh: Warehouse, cleaned: DataFrame, files: list[str]) -> DataFrame:
    """The latest delivered row of each position, cleaned, unless it or a later one was applied before."""
    latest = Window.partitionBy(*POSITION).orderBy(F.desc("delivered_at"))
    newest = join_texts(cleaned).withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1).drop("_n")
    applied = wh.read_files("corrections", files).groupBy(*POSITION).agg(F.max("delivered_at").alias("_applied"))
    open_ = F.col("_applied").isNull() | (F.col("delivered_at") > F.col("_applied"))
    return split_texts(newest.join(applied, POSITION, "left").where(open_).drop("_applied"))


def apply_corrections(wh: Warehouse, delivered: DataFrame) -> int:
    """Bring corrected rows of yearly files into silver and the star; returns how many positions changed.

    ``delivered`` has the position, the 29 raw text columns and ``delivered_at``.
    The latest row of each position replaces what is stored; unknown positions
    are added and others stay. Silver ids and accident keys of known positions
    are kept; new accidents are numbered above all others by position. A
    position whose row has no date or overflows leaves silver and the fact,
    one without a state the fact only, and each is recorded as a reject.

    Only the yearly files that the delivery touches are written anew, as a new
    revision that silver and the fact switch to together. If a run stops
    before that, nothing has changed for readers and it can be repeated; so
    can a complete run, which then finds nothing to do.
    """
    load_star(wh)  # rows of earlier runs get their facts first
    files = batch_files(delivered)
    scratch = wh.scratch("corrections")
    rows = clean_records(delivered.select(*POSITION, "delivered_at", *EXPECTED_COLUMNS))
    _write(pending_corrections(wh, rows, files), f"{scratch}/cleaned")
    cleaned = wh.spark.read.parquet(f"{scratch}/cleaned")
    files = batch_files(cleaned)
    if files:
        _replace_rows(wh, cleaned, files, f"{scratch}/changed")
    n = cleaned.count()
    wh.remove_scratch(scratch)
    return n


def _write(rows: DataFrame, folder: str) -> None:
    with write_settings(rows.sparkSession, rows):
        rows.write.parquet(folder, compression="zstd")


def _replace_rows(wh: Warehouse, cleaned: DataFrame, files: list[str], folder: str) -> None:
    revision = time.time_ns()
    silver = wh.read_files("silver", files)
    ids = silver.select(*POSITION, "id")
    good = join_texts(cleaned.where(F.col("outcome") == OK).drop("outcome", "raw_record", "delivered_at"))
    top = wh.max_value("silver", "id")
    fresh = assign_dense_keys(good.join(ids, POSITION, "left_anti"), POSITION, "id", top)
    _write(split_texts(good.join(ids, POSITION).unionByName(fresh)).withColumn("processed_at", F.current_timestamp()), folder)
    changed = wh.spark.read.parquet(folder)
    kept = split_texts(join_texts(silver).join(cleaned.select(*POSITION), POSITION, "left_anti"))
    wh.append("silver", kept.unionByName(changed), sort_by=["id"], revision=revision)

    extend_dimensions(wh, changed)
    dims = {spec.table: broadcast_if_small(wh.read(spec.table)) for spec in DIMENSIONS}
    facts = wh.read_files("fato_acidente", files)
    located = changed.where(F.col("uf").isNotNull())
    keys = facts.select(F.col("source_id").alias("id"), "sk_acidente")
    known = located.join(keys, "id")
    added = assign_dense_keys(located.join(keys, "id", "left_anti"), POSITION, "sk_acidente", wh.max_value("fato_acidente", "sk_acidente"))
    new_facts = project_fact(attach_keys(known.unionByName(added), dims), keep=["sk_acidente", "source_file"])
    replaced = ids.join(cleaned.select(*POSITION), POSITION, "left_semi").select(F.col("id").alias("source_id"))
    facts = facts.join(replaced, "source_id", "left_anti").unionByName(new_facts.withColumn("loaded_at", F.current_timestamp()))
    wh.append("fato_acidente", facts, sort_by=["sk_acidente"], revision=revision)
    wh.publish_revision(files, revision)

    failed = reject_rows(cleaned.where(F.col("outcome") != OK), "transform", F.col("outcome"), F.col("raw_record"))
    stateless = F.to_json(F.struct("id", "uf", "municipio", "br", "km"), {"ignoreNullFields": "false"})
    failed = failed.unionByName(reject_rows(changed.where(F.col("uf").isNull()), "load", "no_location", stateless))
    same = [*POSITION, "error_type", "payload"]
    wh.append("rejects", failed.join(wh.read_files("rejects", files).select(*same), same, "left_anti"))
    refresh_summaries(wh, whole=True)
    state = [("corrections", max(top, wh.max_value("silver", "id")), datetime.now(timezone.utc))]
    wh.append("load_state", wh.spark.createDataFrame(state, wh.schema("load_state")))
    wh.append("corrections", cleaned.select(*POSITION, "delivered_at"))


def apply_corrected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts by position after a full load and the corrected deliveries that followed it."""
    wh = star_warehouse(spark, data_dir, "apply_corrected_files")
    apply_corrections(wh, read_input(spark, data_dir, "corrected_rows"))
    return fact_natural_values(wh, keep=["sk_acidente"])


# Snapshots --------------------------------------------------------------------------

def restore_silver_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rebuilt from the snapshots of one transform run per year of landing, with that year."""
    lost = Warehouse(spark, run_folder(spark, "yearly-runs"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    landed = read_input(spark, data_dir, "accident_rows")
    landing_year = F.year(F.to_utc_timestamp("ingested_at", zone))
    for year in sorted(r[0] for r in landed.select(landing_year).distinct().collect()):  # a handful of years
        transform_run(lost, landed, str(year), arrived=landing_year == year)
    restored = Warehouse(spark, run_folder(spark, "restored"))
    restore_silver(lost, restored)
    # The snapshot log alone tells which run each id belongs to.
    runs = lost.read("snapshot_log").select(F.col("run_id").cast("int").alias("run_year"), "first_id", "last_id")
    rows = restored.read("silver").join(F.broadcast(runs), F.col("id").between(F.col("first_id"), F.col("last_id")))
    return rows.select("run_year", *EXPECTED_COLUMNS)


# Rows set aside ---------------------------------------------------------------------

PRESENT, UNREADABLE, RESTORED = "present", "unreadable", "restored"


def replay(wh: Warehouse, rejects: DataFrame) -> DataFrame:
    """Clean set-aside rows once more, add those that now pass to silver, and return each position's outcome.

    Of several rejects of one position the latest counts, then the first text
    in code point order. Its payload holds the 29 columns in file order,
    separated by ``;``. A position that silver holds stays as it is.
    """
    order = Window.partitionBy(*POSITION).orderBy(F.desc("rejected_at"), F.asc_nulls_last("payload"))
    latest = rejects.where(F.col("source_row").isNotNull()).withColumn("_n", F.row_number().over(order)).where(F.col("_n") == 1)
    files = batch_files(latest)
    stored = wh.read_files("silver", files).select(*POSITION, F.lit(True).alias("stored"))
    fields = F.split("payload", ";", -1)
    rows = latest.join(stored, POSITION, "left").select(
        *POSITION, F.col("stored").isNotNull().alias("stored"), F.coalesce(F.size(fields) == len(EXPECTED_COLUMNS), F.lit(False)).alias("readable"),
        *[F.get(fields, i).alias(c) for i, c in enumerate(EXPECTED_COLUMNS)])
    scratch = wh.scratch("replay")
    clean_records(rows, keep_raw=False).write.parquet(scratch)
    cleaned = wh.spark.read.parquet(scratch)
    outcome = (F.when(F.col("stored"), PRESENT).when(~F.col("readable"), UNREADABLE)
               .when(F.col("outcome").isin(NO_DATE, OVERFLOW), F.col("outcome")).otherwise(RESTORED))
    outcomes = wh.path(f"replays/{uuid.uuid4().hex}")
    cleaned.select(*POSITION, outcome.alias("outcome")).write.parquet(outcomes)
    passed = cleaned.where(outcome == RESTORED).drop("stored", "readable", "outcome")
    numbered = assign_dense_keys(passed, POSITION, "id", wh.max_value("silver", "id"))
    wh.append("silver", numbered.withColumn("processed_at", F.current_timestamp()), sort_by=["id"])
    wh.remove_scratch(scratch)
    return wh.spark.read.parquet(outcomes)


def replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every row that earlier runs had set aside."""
    wh = silver_warehouse(spark, data_dir, "replay_rejects")
    return replay(wh, read_input(spark, data_dir, "reject_log"))
