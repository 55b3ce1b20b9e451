"""Jobs over the raw inputs: yearly-file lines, bronze landing and the queue.

Each function takes a Spark session and the folder holding the landed tables.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.model import EXPECTED_COLUMNS, RAW_VALUE_COLUMNS
from roadstar.operators.cleaning import POSITION, first_copies
from roadstar.operators.keys import assign_dense_keys
from roadstar.plans.inputs import read_input
from roadstar.plans.stages import reject_rows
from roadstar.session import run_folder
from roadstar.sources import messages as msg
from roadstar.sources import yearly_files as yf
from roadstar.sources.files import export_records, split_export_header
from roadstar.warehouse import Warehouse


class NoInputError(RuntimeError):
    """Raised when none of the requested yearly files can be read."""


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "csv_lines"), read_input(spark, data_dir, "source_files")


def all_years(source_files: DataFrame) -> list[int]:
    """Every year named in the file catalogue (one row per file)."""
    return sorted({int(r["ano"]) for r in source_files.select("ano").distinct().collect()})


# Yearly files -------------------------------------------------------------------

def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each readable line as a map from its file's header names to field texts."""
    return yf.scan_csv(*_inputs(spark, data_dir))


def skip_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with more fields than their header, quarantined as rejects."""
    lines, files = _inputs(spark, data_dir)
    bad = yf.skip_bad_lines(lines, files)
    wh = Warehouse(spark, run_folder(spark, "skip_bad_lines"))
    wh.append("rejects", reject_rows(bad, "ingestion", "bad_line", F.col("line")))
    return bad


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each header position of each file with its normalized column name."""
    return yf.header_positions(read_input(spark, data_dir, "source_files"))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable lines with the 29 expected columns bound by normalized name."""
    return yf.conform_lines(*_inputs(spark, data_dir))


def add_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable lines tagged with their year and file base name."""
    return yf.add_lineage(*_inputs(spark, data_dir))


def resolve_and_record(wh: Warehouse, lines: DataFrame, files: DataFrame, years: list[int]) -> list:
    """Resolve the requested years, record missing or empty files, fail if none is read."""
    status = yf.resolve_years(wh.spark, files, lines, years)
    rows = status.collect()  # one row per requested year
    unreadable = [r for r in rows if r["status"] != "read"]
    if unreadable:
        seen = wh.read("rejects").where(F.col("error_type") == "missing_file").select("source_file")
        new = wh.spark.createDataFrame(
            [(r["source_file"], None, f"{r['status']} file") for r in unreadable],
            "source_file string, source_row bigint, payload string",
        ).join(seen, "source_file", "left_anti")
        wh.append("rejects", reject_rows(new, "ingestion", "missing_file", F.lit(None).cast("string")))
    if not any(r["status"] == "read" for r in rows):
        raise NoInputError(f"none of the requested yearly files can be read: {years}")
    return rows


def scan_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every catalogued year plus 2015: read, missing or empty."""
    lines, files = _inputs(spark, data_dir)
    years = sorted(set(all_years(files)) | {2015})
    wh = Warehouse(spark, run_folder(spark, "scan_years"))
    rows = resolve_and_record(wh, lines, files, years)
    schema = "ano int, source_file string, status string, data_lines bigint"
    return spark.createDataFrame([tuple(r) for r in rows], schema)


# Bronze ---------------------------------------------------------------------------

def land_lines(
    wh: Warehouse,
    lines: DataFrame,
    files: DataFrame,
    years: list[int] | None = None,
    max_records: int | None = None,
) -> int:
    """Ingestion stage: land readable lines of the requested years as bronze.

    Missing or empty files and over-long lines are recorded as rejects.
    Positions already in bronze are skipped, so a rerun adds nothing. With
    ``max_records`` only the first that many readable lines of each file are
    landed (null or 0: all). Returns the number of rows landed.
    """
    years = years or all_years(files)
    lines = lines.where(F.col("source_file").isin([yf.file_name(y) for y in years]))
    rows = resolve_and_record(wh, lines, files, years)
    readable = [r["source_file"] for r in rows if r["status"] == "read"]
    return land_documents(wh, lines, files.where(F.col("source_file").isin(readable)), readable, max_records)


def land_documents(wh: Warehouse, lines: DataFrame, files: DataFrame, names: list[str], max_records: int | None = None) -> int:
    """Append the readable lines of some files to bronze and set the over-long ones aside.

    Each line is split once, into a scratch copy that the documents, their ids
    and the rejects are then taken from. ``names`` lists the files.
    """
    landed = wh.read_files("bronze", names).select(*POSITION)
    bad = wh.read_files("rejects", names).where(F.col("error_type") == "bad_line").select(*POSITION)
    scratch = wh.scratch("documents")
    yf.parse_documents(lines, files).write.parquet(scratch)
    parsed = wh.spark.read.parquet(scratch)
    overlong = parsed.where("bad_line is not null").join(bad, POSITION, "left_anti")
    wh.append("rejects", reject_rows(overlong, "ingestion", "bad_line", F.col("bad_line")))

    docs = parsed.where("raw_data is not null").drop("bad_line")
    if max_records:
        ranked = assign_dense_keys(docs, POSITION, "_rank", partition_cols=["source_file"])
        docs = ranked.where(F.col("_rank") <= max_records).drop("_rank")
    fresh = docs.join(landed, POSITION, "left_anti")
    numbered = assign_dense_keys(fresh, POSITION, "id", wh.max_value("bronze", "id"))
    n = wh.append("bronze", numbered.withColumn("ingested_at", F.current_timestamp()), sort_by=["id"])
    wh.remove_scratch(scratch)
    return n


def land_exports(wh: Warehouse, exports: DataFrame) -> int:
    """Ingestion stage for whole exported files, whose quoted fields may hold line breaks.

    Positions are record numbers after the header. Returns the number of
    records landed; files without a header give none.
    """
    scratch = wh.scratch("records")
    export_records(exports).write.parquet(scratch)
    data, files = split_export_header(wh.spark.read.parquet(scratch), exports)
    n = land_documents(wh, data, files, [r[0] for r in exports.select("source_file").collect()])  # one row per file
    wh.remove_scratch(scratch)
    return n


def ingest_file_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze after landing every exported file once."""
    wh = Warehouse(spark, run_folder(spark, "ingest_file_exports"))
    start = time.time()
    n = land_exports(wh, read_input(spark, data_dir, "file_exports"))
    wh.log_stage(uuid.uuid4().hex, "ingestion", n, time.time() - start, True)
    return wh.read("bronze")


def ingest_yearly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze after landing every catalogued year's lines once."""
    lines, files = _inputs(spark, data_dir)
    wh = Warehouse(spark, run_folder(spark, "ingest_yearly_files"))
    start = time.time()
    n = land_lines(wh, lines, files)
    wh.log_stage(uuid.uuid4().hex, "ingestion", n, time.time() - start, True)
    return wh.read("bronze")


def land_rows(wh: Warehouse, rows: DataFrame) -> int:
    """Land parsed rows as bronze JSON documents of their 30 value columns.

    Null values are kept as JSON null keys. Positions already landed are
    skipped. Returns the number of rows landed.
    """
    doc = F.to_json(F.struct(*RAW_VALUE_COLUMNS), {"ignoreNullFields": "false"})
    fresh = first_copies(rows.select(*POSITION, doc.alias("raw_data"), "ingested_at"), wh.read("bronze"))
    base = wh.max_value("bronze", "id")
    return wh.append("bronze", assign_dense_keys(fresh, POSITION, "id", base), sort_by=["id"])


def land_bronze_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze after landing every distinct position of the parsed rows."""
    wh = Warehouse(spark, run_folder(spark, "land_bronze_records"))
    land_rows(wh, read_input(spark, data_dir, "accident_rows"))
    return wh.read("bronze")


def head_per_file(spark: SparkSession, data_dir: str, n: int | None = 1000) -> DataFrame:
    """The first ``n`` positions of each file (all when ``n`` is null or 0)."""
    positions = read_input(spark, data_dir, "accident_rows").select(*POSITION).distinct()
    ranked = assign_dense_keys(positions, POSITION, "rank", partition_cols=["source_file"])
    if n:
        ranked = ranked.where(F.col("rank") <= n)
    return ranked.select(*POSITION, F.col("rank").cast("int"))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """File rows and queue records in one frame aligned by column name."""
    rows = read_input(spark, data_dir, "accident_rows").select(
        F.lit("file").alias("origin"), *POSITION, *EXPECTED_COLUMNS
    )
    parsed = msg.parse_bodies(read_input(spark, data_dir, "queue_messages")).where(F.col("good"))
    records = parsed.select(F.explode("records").alias("fields"))
    records = records.select(
        "fields",
        F.col("fields")["_source_file"].alias("source_file"),
        F.col("fields")["source_row"].try_cast("double").cast("long").alias("source_row"),
    )
    conformed = msg.conform_records(records, ["source_file", "source_row"]).select(
        F.lit("message").alias("origin"), *POSITION, *EXPECTED_COLUMNS
    )
    return rows.unionByName(conformed)


# Queue --------------------------------------------------------------------------

def publish_message_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's positions packed into JSON-array messages of at most 500, stored as compressed text."""
    batches = msg.pack(read_input(spark, data_dir, "accident_rows"))
    folder = run_folder(spark, "publish_message_batches")
    batches.write.json(f"{folder}/queue", compression="gzip")
    schema = ("source_file string, batch_no int, n_records int, first_source_row bigint, "
              "last_source_row bigint, body string")
    return spark.read.schema(schema).json(f"{folder}/queue")


def unpack_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of each good message, keys as written."""
    return msg.unpack(read_input(spark, data_dir, "queue_messages")).drop("published_at")


def message_redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than once, with their times and body agreement."""
    m = read_input(spark, data_dir, "queue_messages").select("message_id", "published_at", F.sha2("body", 256).alias("digest"))
    return (
        m.groupBy("message_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("published_at").alias("first_published_at"),
            F.max("published_at").alias("last_published_at"),
            (F.min("digest") == F.max("digest")).alias("same_body"),
        )
        .where(F.col("deliveries") > 1)
    )
