"""The stages of a load run: transform into silver, load the star, check it.

Each stage reads what earlier stages stored, writes its own tables and
returns the counts it handled. Stages are idempotent: a position already in
silver (or already rejected) is not cleaned again, and silver rows at or
below the load high-water mark are not loaded again.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstar.model import EXPECTED_COLUMNS
from roadstar.operators.cleaning import NO_DATE, OK, OVERFLOW, POSITION, clean_records, first_copies, join_texts, split_texts, with_news
from roadstar.operators.dimensions import DIMENSIONS, new_members
from roadstar.operators.keys import assign_dense_keys, bucket_offsets, continue_ranks
from roadstar.operators.star import (
    attach_keys,
    broadcast_if_small,
    merge_summaries,
    project_fact,
    summary_cause_year,
    summary_state_year,
)
from roadstar.session import write_settings
from roadstar.warehouse import Warehouse


@dataclass
class TransformResult:
    stored: int
    no_date: int
    overflow: int


@dataclass
class LoadResult:
    facts: int
    no_location: int
    members: dict[str, int]


def run_stage(wh: Warehouse, run_id: str, name: str, work: Callable[[], tuple[int, bool]]) -> bool:
    """Run one stage, which returns its rows and whether it passed, and log it, also if it raises."""
    start = time.time()
    try:
        rows, ok = work()
    except Exception:
        wh.log_stage(run_id, name, None, None, False)
        raise
    wh.log_stage(run_id, name, rows, time.time() - start, ok)
    return ok


def reject_rows(df: DataFrame, stage: str, error_type: F.Column | str, payload: F.Column) -> DataFrame:
    et = F.lit(error_type) if isinstance(error_type, str) else error_type
    return df.select(
        F.lit(stage).alias("stage"),
        et.alias("error_type"),
        "source_file",
        F.col("source_row").cast("long"),
        payload.alias("payload"),
        F.current_timestamp().alias("rejected_at"),
        (F.col("message_id") if "message_id" in df.columns else F.lit(None)).cast("long").alias("message_id"),
    )


def batch_files(rows: DataFrame) -> list[str]:
    """The yearly files a batch touches: a handful, one per year at most."""
    return [r[0] for r in rows.select("source_file").distinct().collect()]


def decided_positions(wh: Warehouse, files: list[str] | None = None) -> DataFrame:
    """Positions already stored in silver or rejected by the transform stage.

    With ``files`` only those yearly files are read, so the check costs what
    the batch touches rather than the whole silver table.
    """
    silver = wh.read_files("silver", files).select(*POSITION)
    rejected = wh.read_files("rejects", files).where(
        (F.col("stage") == "transform") & F.col("source_row").isNotNull()
    ).select(*POSITION)
    return silver.unionByName(rejected)


ARRIVAL = ["published_at", "message_id", "record_no"]
FULL_SECOND = 65_536
"""A second with more queue records than this is numbered message by message."""


def number_arrivals(rows: DataFrame, base: int) -> DataFrame:
    """Add ``id`` above ``base`` in order of arrival; records without a time come first.

    Each second of publication is a bucket of its own, and in a full second
    each message is.
    """
    second = F.unix_seconds("published_at")
    full = rows.groupBy(second.alias("_second")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > FULL_SECOND)
    rows = rows.join(full, second.eqNullSafe(F.col("_second")), "left")
    message = F.when(F.col("_n").isNotNull(), F.struct("published_at", "message_id"))
    # Inside a struct null equals null, so a bucket without a time finds its offset too.
    bucket = F.struct(second.alias("second"), message.alias("message"))
    return assign_dense_keys(rows, ARRIVAL, "id", base, bucket_by=bucket).drop("_second", "_n")


def store_silver(wh: Warehouse, raw_rows: DataFrame, files: list[str] | None = None, arrived: F.Column | None = None) -> TransformResult:
    """Clean new positions of ``raw_rows`` into silver; reject the rest.

    ``raw_rows`` holds ``source_file``, ``source_row`` and the 29 raw text
    columns (missing ones may be absent). Of several copies of a position the
    one with the earliest ``ingested_at`` counts; with ``arrived``, a condition
    on ``ingested_at``, only positions whose earliest copy meets it are taken.
    Ids continue above the stored maximum, dense in (source_file,
    source_row) order, or in order of arrival for queue records, which carry
    the ``ARRIVAL`` columns. A column ``raw_record`` with the record's own text
    goes into its reject; else the raw columns do, as JSON. Undated rows are rejected as ``no_date`` and dated
    rows with an overflowing value as ``overflow``. ``files`` names the
    yearly files the batch touches when the caller knows them cheaply;
    otherwise they are read from ``raw_rows``.
    """
    spark = wh.spark
    present = set(raw_rows.columns)
    queued = set(ARRIVAL) <= present
    own_text = "raw_record" in present
    raw = raw_rows.select(
        *POSITION,
        *(ARRIVAL if queued else []),
        *(["raw_record"] if own_text else []),
        *(["ingested_at"] if "ingested_at" in present else []),
        *[F.col(c).cast("string") if c in present else F.lit(None).cast("string").alias(c) for c in EXPECTED_COLUMNS],
    )
    files = batch_files(raw) if files is None else files
    decided = decided_positions(wh, files)
    if queued:
        cleaned = clean_records(raw.join(decided, POSITION, "left_anti"), keep_raw=not own_text)
    else:
        # Cleaned rows are smaller than raw ones, so they are what is shuffled. They
        # are ranked where they lie; the scratch copy then tells how to go on.
        cleaned = clean_records(raw, keep_raw=not own_text)
        if wh.exists(wh.path("silver")):
            cleaned = with_news(cleaned, decided)
        cleaned = first_copies(join_texts(cleaned), decided, arrived)
        upto = Window.partitionBy("source_file", "_key_bucket").orderBy("source_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cleaned = cleaned.withColumn("_key_rank", F.count_if(F.col("outcome") == OK).over(upto))

    # One pass over the input: the cleaned rows are written once and both
    # silver and the rejects are read from that copy.
    scratch = wh.scratch("transform")
    seen = Observation("transform")
    with write_settings(spark, cleaned):
        cleaned.observe(
            seen, *[F.count_if(F.col("outcome") == o).alias(o) for o in (OK, NO_DATE, OVERFLOW)]
        ).write.parquet(scratch, compression="zstd")
    staged = spark.read.parquet(scratch)
    counts = {o: int(seen.get.get(o) or 0) for o in (OK, NO_DATE, OVERFLOW)}

    if counts.get(NO_DATE, 0) or counts.get(OVERFLOW, 0):
        bad = staged.where(F.col("outcome") != OK)
        wh.append("rejects", reject_rows(bad, "transform", F.col("outcome"), F.col("raw_record")))

    if counts.get(OK, 0):
        base = wh.max_value("silver", "id")
        good = staged.where(F.col("outcome") == OK).drop("outcome", "raw_record")
        if queued:
            keyed = number_arrivals(good, base)
        else:
            bucket = ["source_file", "_key_bucket"]
            sizes = good.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_key_size"))
            # The scratch copy holds the texts as they were shuffled; they come apart in silver only.
            keyed = split_texts(continue_ranks(good, F.broadcast(bucket_offsets(sizes, bucket)), bucket, "id", base))
        # Rows by position are in order of their ids already.
        wh.append("silver", keyed.withColumn("processed_at", F.current_timestamp()), sort_by=["id"] if queued else None)

    wh.remove_scratch(scratch)
    return TransformResult(counts.get(OK, 0), counts.get(NO_DATE, 0), counts.get(OVERFLOW, 0))


def transform_run(wh: Warehouse, raw_rows: DataFrame, run_id: str, files: list[str] | None = None, arrived: F.Column | None = None) -> TransformResult:
    """Clean new positions into silver and write the snapshot of exactly the rows that this run stored.

    The run is noted before it stores anything. If it stops before its
    snapshot is complete, the next run writes that one first.
    """
    finish_snapshots(wh)
    after = wh.spark.createDataFrame([(run_id, wh.max_value("silver", "id"))], wh.schema("transform_runs"))
    wh.append("transform_runs", after)
    result = store_silver(wh, raw_rows, files, arrived)
    finish_snapshots(wh)
    return result


def finish_snapshots(wh: Warehouse) -> None:
    """Write the snapshot of the last run, unless it is there or the run stored nothing.

    A snapshot holds the 29 typed columns. The snapshot log ties it to the ids
    it covers, and names only folders that were written completely.
    """
    run = wh.read("transform_runs").agg(F.max_by(F.struct("run_id", "after_id"), "after_id").alias("run"), F.max("after_id").alias("after")).first()
    newest = wh.max_value("silver", "id")
    first = max(run["after"] or 0, wh.max_value("snapshot_log", "last_id")) + 1
    if run["run"] is None or newest < first:
        return
    folder = f"snapshots/run={run['run']['run_id']}/from={first}-{uuid.uuid4().hex[:8]}"
    rows = wh.read("silver").where(F.col("id").between(first, newest))
    rows.select(*EXPECTED_COLUMNS).write.parquet(wh.path(folder), compression="zstd")
    log = wh.spark.createDataFrame([(run["run"]["run_id"], first, newest, folder)], wh.schema("snapshot_log"))
    wh.append("snapshot_log", log)


def read_snapshots(wh: Warehouse) -> DataFrame:
    """Rows of all complete snapshots: ``run_id``, the first id of the run's rows, the part of a file they lie in, and the 29 columns."""
    schema = wh.schema("silver")
    typed = T.StructType([f for f in schema.fields if f.name in EXPECTED_COLUMNS])
    log = wh.read("snapshot_log").select("run_id", "first_id", "folder").collect()  # one row per run
    if not log:
        return wh.spark.createDataFrame([], T.StructType([T.StructField("run_id", T.StringType()), T.StructField("first_id", T.LongType()), T.StructField("part", T.StringType()), *typed.fields]))
    rows = wh.spark.read.schema(typed).option("basePath", wh.path("snapshots")).parquet(*[wh.path(r["folder"]) for r in log])
    folder = F.regexp_extract("_metadata.file_path", r"/(from=[^/]+)/[^/]+$", 1)
    runs = wh.spark.createDataFrame([(r["folder"].rpartition("/")[2], r["run_id"], r["first_id"]) for r in log], "folder string, run_id string, first_id long")
    part = F.struct("_metadata.file_path", "_metadata.file_block_start").alias("part")
    return rows.select(*EXPECTED_COLUMNS, folder.alias("folder"), part).join(F.broadcast(runs), "folder").select("run_id", "first_id", "part", *EXPECTED_COLUMNS)


def restore_silver(lost: Warehouse, restored: Warehouse) -> int:
    """Fill the silver table of a new warehouse from the snapshots of one that lost its own.

    Every run's rows get ids from the range that they had. Snapshots hold no
    positions, so the restored rows have none. Returns the number of rows.
    """
    scratch = restored.scratch("snapshots")
    read_snapshots(lost).withColumn("place", F.monotonically_increasing_id()).write.parquet(scratch)
    placed = restored.spark.read.parquet(scratch)
    # One task reads a part from end to end, so its places have no gaps and the rows need not be moved.
    bucket = ["first_id", "part"]
    parts = placed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_key_size"), F.min("place").alias("_begin"))
    begins = bucket_offsets(parts, bucket).join(parts.select(*bucket, "_begin"), bucket)
    ranked = placed.withColumn("_key_bucket", F.lit(0)).withColumn("_key_rank", F.col("place") + 1)
    rows = continue_ranks(ranked, F.broadcast(begins.select(*bucket, (F.col("_key_offset") - F.col("_begin")).alias("_key_offset"))), bucket, "id")
    lineage = {"source_file": F.lit(None).cast("string"), "source_row": F.lit(None).cast("long"), "processed_at": F.current_timestamp()}
    n = restored.append("silver", rows.withColumns(lineage))
    restored.remove_scratch(scratch)
    return n


def load_high_water_mark(wh: Warehouse) -> int:
    """Largest silver id already handled by a completed load."""
    return wh.max_value("load_state", "max_silver_id")


def load_star(wh: Warehouse, run_id: str = "load") -> LoadResult:
    """Load new silver rows into the five dimensions and the fact.

    Dimensions are written before the fact, so a crash leaves at most unused
    members. New facts get ``sk_acidente`` above the stored maximum, dense in
    ``source_id`` order. Rows without a location are rejected as
    ``no_location``. Summaries are then refreshed.
    """
    hwm = load_high_water_mark(wh)
    silver = wh.read("silver").where(F.col("id") > hwm)
    top = silver.agg(F.max("id").alias("m")).first()["m"]
    if top is None:
        return LoadResult(0, 0, {})

    members = extend_dimensions(wh, silver)
    dims = {spec.table: broadcast_if_small(wh.read(spec.table)) for spec in DIMENSIONS}
    # Silver rows are dated, so those with a state are the ones that become facts.
    # Fact rows are much smaller, so they are numbered after the lookups, by the
    # counts of the rows that they come from.
    located = silver.where(F.col("uf").isNotNull())
    # A load that crashed after writing its facts must not add them twice.
    if wh.max_value("fato_acidente", "source_id") > hwm:
        loaded = wh.read("fato_acidente").where(F.col("source_id") > hwm).select(F.col("source_id").alias("id"))
        located = located.join(loaded, "id", "left_anti")
    fact_base = wh.max_value("fato_acidente", "sk_acidente")
    facts = project_fact(attach_keys(located, dims), keep=["source_file"])
    numbered = assign_dense_keys(facts, ["source_id"], "sk_acidente", fact_base, counted=located.select(F.col("id").alias("source_id")))
    n_facts = wh.append("fato_acidente", numbered.withColumn("loaded_at", F.current_timestamp()), sort_by=["sk_acidente"])

    missing = silver.where(F.col("uf").isNull())
    done = wh.read("rejects").where((F.col("stage") == "load")).select(*POSITION)
    missing = missing.join(done, POSITION, "left_anti")
    payload = F.to_json(F.struct("id", "uf", "municipio", "br", "km"), {"ignoreNullFields": "false"})
    n_missing = wh.append("rejects", reject_rows(missing, "load", "no_location", payload))

    refresh_summaries(wh, newest=fact_base + n_facts)
    state = wh.spark.createDataFrame(
        [(run_id, int(top), datetime.now(timezone.utc))], wh.schema("load_state")
    )
    wh.append("load_state", state)
    return LoadResult(n_facts, n_missing, members)


def extend_dimensions(wh: Warehouse, silver: DataFrame) -> dict[str, int]:
    """Append the members that silver rows bring to each dimension; returns their numbers."""
    added = {}
    for spec in DIMENSIONS:
        fresh = new_members(silver, wh.read(spec.table), spec, wh.max_value(spec.table, spec.key)).drop("first_id")
        added[spec.table] = wh.append(spec.table, fresh, sort_by=[spec.key])
    return added


def refresh_summaries(wh: Warehouse, newest: int | None = None, whole: bool = False) -> None:
    """Publish new versions of both summaries.

    Only facts above the largest key that a summary already counts are read,
    and their sums are merged into the stored ones. After a change to older
    facts, ``whole`` counts all of them again. ``newest`` is the largest
    accident key, if known.
    """
    newest = wh.max_value("fato_acidente", "sk_acidente") if newest is None else newest
    fact, dim_time = wh.read("fato_acidente"), wh.read("dim_tempo")
    for name, summarise, dim in (("mv_resumo_uf_ano", summary_state_year, "dim_localizacao"), ("mv_top_causas", summary_cause_year, "dim_causa")):
        counted = 0 if whole else wh.summary_covers(name)
        added = summarise(fact.where(F.col("sk_acidente") > counted) if counted else fact, dim_time, wh.read(dim))
        wh.replace_summary(name, merge_summaries(wh.read(name), added) if counted else added, covers=newest)


class QualityGateError(RuntimeError):
    """Raised once when any post-load check fails, naming every failure."""


def _check(name: str, observed: F.Column, passed: F.Column) -> F.Column:
    return F.struct(
        F.lit(name).alias("check_name"), observed.cast("long").alias("observed"), passed.alias("passed")
    )


def quality_checks(wh: Warehouse) -> DataFrame:
    """One row per check: ``check_name``, ``observed``, ``passed``.

    All three checks run, whatever the outcome of the others.
    """
    null_time = F.count_if(F.col("sk_tempo").isNull())
    negative = F.count_if(F.col("mortos") < 0)
    fact = wh.read("fato_acidente").agg(
        F.array(
            _check("fact_null_sk_tempo", null_time, null_time == 0),
            _check("fact_negative_mortos", negative, negative == 0),
        ).alias("c")
    )
    rows = F.count(F.lit(1))
    silver = wh.read("silver").agg(F.array(_check("silver_rows", rows, rows > 0)).alias("c"))
    return fact.unionByName(silver).select(F.explode("c").alias("c")).select("c.*")


def enforce_quality(results: list) -> None:
    """Raise one error listing every failed check with its own count."""
    failed = [r for r in results if not r["passed"]]
    if failed:
        detail = "; ".join(f"{r['check_name']}={r['observed']}" for r in failed)
        raise QualityGateError(f"quality gate failed: {detail}")
