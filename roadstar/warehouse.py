"""Parquet tables of the bronze, silver and gold layers under one root folder.

Tables are append-only folders of Parquet files. Each append is one Spark job
whose files appear at job commit, so a failed task or a lost executor leaves
no partial rows behind. Summary tables are versioned: a refresh writes a
complete new version and then appends one row to a small pointer table, so a
reader sees the previous or the new version, never a mix.

Silver and the fact are stored by yearly file. A correction writes the affected
files anew under a new revision number, and one append to the table of revisions
makes both tables switch together. Nothing is ever deleted or changed in place.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstar import model
from roadstar.session import write_settings

# Schema of every warehouse table, by name.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "bronze": model.BRONZE_SCHEMA,
    "silver": model.SILVER_SCHEMA,
    "rejects": model.REJECT_SCHEMA,
    "run_log": model.RUN_LOG_SCHEMA,
    "dim_tempo": model.DIM_TIME_SCHEMA,
    "dim_localizacao": model.DIM_LOCATION_SCHEMA,
    "dim_causa": model.DIM_CAUSE_SCHEMA,
    "dim_tipo_acidente": model.DIM_TYPE_SCHEMA,
    "dim_condicao": model.DIM_CONDITION_SCHEMA,
    "fato_acidente": model.FACT_SCHEMA,
    "mv_resumo_uf_ano": model.SUMMARY_STATE_YEAR_SCHEMA,
    "mv_top_causas": model.SUMMARY_CAUSE_YEAR_SCHEMA,
    "message_log": T.StructType([
        T.StructField("message_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("handled_at", T.TimestampType()),
    ]),
    "state_counts": T.StructType([
        T.StructField("uf", T.StringType()),
        T.StructField("accidents", T.LongType()),
        T.StructField("deaths", T.LongType()),
    ]),
    "corrections": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row", T.LongType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]),
    "accident_versions": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row", T.LongType()),
        T.StructField("corrected", T.BooleanType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("outcome", T.StringType()),
        *model.SILVER_TYPED.fields,
    ]),
    "revisions": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("revision", T.LongType()),
    ]),
    "transform_runs": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("after_id", T.LongType()),
    ]),
    "snapshot_log": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("first_id", T.LongType()),
        T.StructField("last_id", T.LongType()),
        T.StructField("folder", T.StringType()),
    ]),
    "transform_state": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("max_bronze_id", T.LongType()),
    ]),
    "load_state": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("max_silver_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
}

SUMMARY_TABLES = ("mv_resumo_uf_ano", "mv_top_causas", "state_counts")

# Tables stored in one folder per yearly file, so that checks for positions
# already stored read only the files a new batch touches; and those of them
# whose files can be replaced by a new revision.
PARTITIONED_BY_FILE = ("bronze", "silver", "fato_acidente", "corrections", "accident_versions")
REVISED = ("silver", "fato_acidente")

_POINTER_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("covers", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


class Warehouse:
    """The layered tables of one warehouse, rooted at a shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def schema(self, name: str) -> T.StructType:
        return TABLE_SCHEMAS[name]

    def _fs(self, path: str):
        sc = self.spark.sparkContext
        hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        hpath, fs = self._fs(path)
        return bool(fs.exists(hpath))

    def _read_path(self, path: str, schema: T.StructType, current: bool = False, keep: list[str] | None = None) -> DataFrame:
        """Rows below a folder; with ``current`` those of each yearly file's current revision."""
        names = list(dict.fromkeys([*schema.fieldNames(), *(keep or [])]))
        if current or keep:
            schema = T.StructType([*schema.fields, *[T.StructField(n, t) for n, t in (("source_file", T.StringType()), ("revision", T.LongType()))
                                                     if n not in schema.fieldNames() and (current or n in keep)]])
        if not self.exists(path):
            return self.spark.createDataFrame([], schema).select(*names)
        df = self.spark.read.schema(schema).parquet(path)
        return (df.where(F.col("revision") == self.revision()) if current else df).select(*names)

    def read(self, name: str) -> DataFrame:
        """The table's rows; an empty frame if nothing was ever written."""
        if name in SUMMARY_TABLES:
            return self._read_summary(name)
        return self._read_path(self.path(name), self.schema(name), current=name in REVISED)

    def revision(self) -> Column:
        """The current revision of each row's yearly file, 0 if it was never corrected."""
        rows = self.read("revisions").groupBy("source_file").agg(F.max("revision").alias("revision")).collect()  # one row per corrected file
        if not rows:
            return F.lit(0).cast("long")
        known = F.create_map(*[F.lit(x) for r in rows for x in (r["source_file"], r["revision"])])
        return F.coalesce(F.element_at(known, F.coalesce("source_file", F.lit(""))), F.lit(0)).cast("long")

    def append(self, name: str, df: DataFrame, sort_by: list[str] | None = None, revision: int | None = None) -> int:
        """Append rows, optionally sorted within files for min/max skipping.

        With ``revision`` they belong to a revision of their yearly files that
        ``publish_revision`` has yet to make current. Returns the number of
        rows written, observed during the write itself.
        """
        columns = {f.name: F.col(f.name).cast(f.dataType) for f in self.schema(name).fields}
        if name in PARTITIONED_BY_FILE:
            columns["source_file"] = F.col("source_file") if "source_file" in df.columns else F.lit(None).cast("string")
            df = df.withColumn("source_file", columns["source_file"])
        if name in REVISED:
            columns["revision"] = self.revision() if revision is None else F.lit(revision).cast("long")
        out = df.select(*[c.alias(n) for n, c in columns.items()])
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        seen = Observation(f"append-{name}")
        writer = out.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").option("compression", "zstd")
        if name in PARTITIONED_BY_FILE:
            writer = writer.partitionBy("source_file", *(["revision"] if name in REVISED else []))
        with write_settings(self.spark, out):
            writer.parquet(self.path(name))
        return int(seen.get.get("rows") or 0)

    def publish_revision(self, files: list[str], revision: int) -> None:
        """Make a written revision of some yearly files the current one, for all tables at once."""
        rows = self.spark.createDataFrame([(f, revision) for f in files], self.schema("revisions"))
        self.append("revisions", rows.coalesce(1))

    def read_files(self, name: str, files: list[str] | None) -> DataFrame:
        """A table's rows of the given yearly files only (all when ``None``), with their ``source_file``.

        For tables stored per file this reads only those files' folders.
        """
        df = self._read_path(self.path(name), self.schema(name), current=name in REVISED, keep=["source_file"])
        return df if files is None else df.where(F.col("source_file").isin(files))

    def max_value(self, name: str, column: str) -> int:
        """Largest value of a key column, 0 for an empty table."""
        row = self.read(name).agg(F.max(column).alias("m")).first()
        return int(row["m"]) if row and row["m"] is not None else 0

    # Versioned summaries ---------------------------------------------------

    def _pointer(self, name: str) -> DataFrame:
        return self._read_path(self.path(f"{name}/_versions"), _POINTER_SCHEMA)

    def current_version(self, name: str) -> int | None:
        row = self._pointer(name).agg(F.max("version").alias("v")).first()
        return int(row["v"]) if row and row["v"] is not None else None

    def _read_summary(self, name: str) -> DataFrame:
        v = self.current_version(name)
        if v is None:
            return self.spark.createDataFrame([], self.schema(name))
        return self._read_path(self.path(f"{name}/v={v}"), self.schema(name))

    def summary_covers(self, name: str) -> int:
        """Largest accident key that the current version of a summary counts, 0 if unknown."""
        row = self._pointer(name).agg(F.max_by("covers", "version").alias("c")).first()
        return int(row["c"]) if row and row["c"] is not None else 0

    def replace_summary(self, name: str, df: DataFrame, covers: int | None = None) -> int:
        """Write a complete new version, then publish it in one append.

        ``covers`` is the largest accident key that the version counts.
        """
        current = self.current_version(name)
        version = max(int(time.time() * 1000), (current or 0) + 1)
        out = df.select([F.col(f.name).cast(f.dataType) for f in self.schema(name).fields])
        out.write.mode("errorifexists").parquet(self.path(f"{name}/v={version}"))
        stamp = datetime.now(timezone.utc)
        self.spark.createDataFrame([(version, covers, stamp)], _POINTER_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.path(f"{name}/_versions"))
        return version

    # Scratch ----------------------------------------------------------------

    def scratch(self, label: str) -> str:
        """A new folder for intermediate results of this run."""
        return self.path(f"_scratch/{label}-{uuid.uuid4().hex[:12]}")

    def remove_scratch(self, path: str) -> None:
        """Delete a scratch folder that this warehouse created."""
        if not path.startswith(self.path("_scratch/")):
            raise ValueError(f"not a scratch folder of this warehouse: {path}")
        hpath, fs = self._fs(path)
        fs.delete(hpath, True)

    # Views ------------------------------------------------------------------

    def register_views(self, prefix: str = "") -> list[str]:
        """Expose every layer as a temporary view for ad-hoc SQL."""
        names = []
        for name in TABLE_SCHEMAS:
            view = f"{prefix}{name}"
            self.read(name).createOrReplaceTempView(view)
            names.append(view)
        return names

    # Run log ----------------------------------------------------------------

    def log_stage(self, run_id: str, stage: str, rows: int | None, duration_s: float | None, ok: bool) -> None:
        row = (run_id, stage, rows, duration_s, datetime.now(timezone.utc), ok)
        self.spark.createDataFrame([row], model.RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.path("run_log")
        )
