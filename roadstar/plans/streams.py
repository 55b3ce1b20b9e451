"""Jobs that consume the message queue: streaming, bounded drains, failures.

Each function takes a Spark session and the folder holding the landed tables.
Streaming jobs publish the queued messages into a queue folder of the run's
warehouse and consume it with Structured Streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.plans.inputs import read_input
from roadstar.plans.stages import read_snapshots
from roadstar.session import run_folder
from roadstar.sources import messages as msg
from roadstar.streaming.silver_stream import (
    handle_messages,
    publish,
    stream_state_counts as run_state_counts,
    stream_to_silver,
    stream_to_star,
)
from roadstar.warehouse import Warehouse


def streamed_warehouse(spark: SparkSession, data_dir: str, label: str) -> Warehouse:
    """A new warehouse whose silver was filled by streaming the queue."""
    wh = Warehouse(spark, run_folder(spark, label))
    publish(read_input(spark, data_dir, "queue_messages"), wh.path("queue"))
    stream_to_silver(spark, wh, wh.path("queue"), wh.path("_checkpoints/silver"))
    return wh


def stream_messages_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after streaming every queued message, once per position."""
    return streamed_warehouse(spark, data_dir, "stream_messages_to_silver").read("silver")


def summary_entries(wh: Warehouse) -> DataFrame:
    """Accidents and deaths of both stored summaries: by year and state, and by year and cause."""
    def entries(table: str, summary: str, member: str) -> DataFrame:
        return wh.read(table).select(F.lit(summary).alias("summary"), "ano", F.col(member).alias("member"), "total_acidentes", "total_mortos")

    return entries("mv_resumo_uf_ano", "uf", "uf").unionByName(entries("mv_top_causas", "causa", "causa_acidente"))


def stream_messages_to_star(spark: SparkSession, data_dir: str, arrivals: int = 3) -> DataFrame:
    """Both summaries after the queue arrived in some parts, in order of publication, each loaded at once."""
    wh = Warehouse(spark, run_folder(spark, "stream_messages_to_star"))
    messages = read_input(spark, data_dir, "queue_messages").withColumn("_at", F.unix_micros("published_at"))
    cuts = messages.approxQuantile("_at", [i / arrivals for i in range(1, arrivals)], 0.01)
    part = sum((F.col("_at") > cut).cast("int") for cut in cuts) if cuts else F.lit(0)
    for i in range(len(cuts) + 1):
        publish(messages.where(part == i), wh.path("queue"))
        stream_to_star(spark, wh, wh.path("queue"), wh.path("_checkpoints/star"))
    return summary_entries(wh)


def stream_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running accidents and deaths per state over the streamed silver rows."""
    wh = streamed_warehouse(spark, data_dir, "stream_state_counts")
    run_state_counts(spark, wh, wh.path("_checkpoints/state_counts"))
    return wh.read("state_counts")


def snapshot_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows one transform run stored, written to a run-stamped snapshot."""
    return read_snapshots(streamed_warehouse(spark, data_dir, "snapshot_silver")).drop("run_id", "first_id", "part")


def isolate_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing messages and failing records, with a reason; the rest goes on to silver."""
    wh = Warehouse(spark, run_folder(spark, "isolate_failures"))
    handle_messages(wh, read_input(spark, data_dir, "queue_messages"))
    return wh.read("rejects").select("message_id", "error_type", "source_row", "payload")


def drain(wh: Warehouse, messages: DataFrame, n: int) -> None:
    """Process pending messages in publication order until ``n`` succeed.

    Bad messages met before the ``n``-th success are rejected and do not
    count; every message after it stays pending for a later run. ``n`` of 0
    processes everything pending.
    """
    first = msg.first_deliveries(messages)
    pending = first.join(wh.read("message_log").select("message_id"), "message_id", "left_anti")
    parsed = msg.parse_bodies(pending).select("message_id", "published_at", "good")
    order = F.struct("published_at", "message_id")
    take = pending
    if n:
        last = parsed.where("good").orderBy("published_at", "message_id").limit(n).agg(
            F.count(F.lit(1)).alias("k"), F.max(order).alias("last")
        ).first()
        if last["k"] == n:
            ts, mid = F.lit(last["last"]["published_at"]), F.lit(last["last"]["message_id"])
            take = pending.where(
                (F.col("published_at") < ts) | ((F.col("published_at") == ts) & (F.col("message_id") <= mid))
            )
    handle_messages(wh, take)


def drain_messages_bounded(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Status of each message after one drain of at most ten successes."""
    wh = Warehouse(spark, run_folder(spark, "drain_messages_bounded"))
    messages = read_input(spark, data_dir, "queue_messages")
    drain(wh, messages, n)
    ids = messages.select("message_id").distinct()
    log = wh.read("message_log").select("message_id", "status")
    return ids.join(log, "message_id", "left").select(
        "message_id", F.coalesce(F.col("status"), F.lit("pending")).alias("status")
    )
