"""Structured Streaming from the message queue into silver, exactly once per position.

Messages are published as Parquet files into a queue folder. A file-source
stream reads all that arrived since its last micro-batch; each micro-batch is
handled by ``foreachBatch``, which

1. keeps the first delivery of each message not yet in the message log,
2. rejects bad messages and records without a file position,
3. keeps, per file position, the record of the earliest-published message,
4. cleans and stores new positions in silver (rejecting undated and
   overflowing rows), skipping positions already stored or rejected,
5. records every handled message in the message log, last.

Progress lives in the stream's checkpoint. A replayed micro-batch finds its
messages in the log or its positions in silver and adds nothing, so stopping
and restarting at any point neither loses nor repeats a row.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstar.operators.cleaning import POSITION
from roadstar.plans.stages import ARRIVAL, TransformResult, load_star, reject_rows, run_stage, transform_run
from roadstar.sources import messages as msg
from roadstar.warehouse import Warehouse

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("delivery", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


BAD_MESSAGE, NO_POSITION = "bad_message", "no_position"


def publish(messages: DataFrame, queue_dir: str) -> None:
    """Append messages to the queue folder in one parallel job.

    Everything published since the last micro-batch is handled together, in
    order of publication time, so the order of the files does not matter.
    """
    rows = messages.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields])
    rows.write.mode("append").parquet(queue_dir)


def split_messages(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of parsed messages with a file position (per position the earliest), and rejects.

    Rejects are bad messages, with their body, and records of good messages
    without a file or row, with their own text.
    """
    bad = parsed.where(~F.col("good")).select(
        "message_id", F.lit(BAD_MESSAGE).alias("error_type"), "source_file",
        F.lit(None).cast("long").alias("source_row"), F.col("body").alias("payload"),
    )
    records = parsed.where(F.col("good")).select(
        "message_id", "published_at", F.posexplode(F.arrays_zip("records", "texts")).alias("pos", "record")
    ).select(
        "message_id", "published_at", (F.col("pos") + 1).alias("record_no"),
        F.col("record.records").alias("fields"), F.col("record.texts").alias("raw_record"),
        F.col("record.records")["_source_file"].alias("source_file"),
        F.col("record.records")["source_row"].try_cast("double").cast("long").alias("source_row"),
    )
    placed = F.col("source_file").isNotNull() & F.col("source_row").isNotNull()
    lost = records.where(~placed).select(
        "message_id", F.lit(NO_POSITION).alias("error_type"), "source_file", "source_row",
        F.col("raw_record").alias("payload"),
    )
    first = Window.partitionBy(*POSITION).orderBy(*ARRIVAL)
    records = records.where(placed).withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1)
    return msg.conform_records(records, [*ARRIVAL, "raw_record", *POSITION]), bad.unionByName(lost)


def handle_messages(wh: Warehouse, messages: DataFrame, run_id: str | None = None) -> TransformResult:
    """Clean one set of messages into silver, snapshot the stored rows, and record the messages in the log."""
    handled = wh.read("message_log").select("message_id")
    # Each body is parsed once; records, rejects and the log are taken from the stored result.
    scratch = wh.scratch("messages")
    msg.parse_bodies(msg.first_deliveries(messages.join(handled, "message_id", "left_anti"))).write.parquet(scratch)
    parsed = wh.spark.read.parquet(scratch)
    records, rejects = split_messages(parsed)

    # All rejects of a message are written by one job, so a message that has one has all.
    seen = wh.read("rejects").where(F.col("error_type").isin(BAD_MESSAGE, NO_POSITION)).select("message_id")
    rejects = rejects.join(seen, "message_id", "left_anti")
    wh.append("rejects", reject_rows(rejects, "transform", F.col("error_type"), F.col("payload")))

    result = transform_run(wh, records, run_id or uuid.uuid4().hex)

    log = parsed.select(
        "message_id", F.when(F.col("good"), "processed").otherwise("failed").alias("status"),
        F.lit(datetime.now(timezone.utc)).alias("handled_at"),
    )
    wh.append("message_log", log)
    wh.remove_scratch(scratch)
    return result


def drain_queue(spark: SparkSession, queue_dir: str, checkpoint: str, handle: Callable[[DataFrame], object]) -> None:
    """Hand everything pending in ``queue_dir`` to ``handle``, then stop; progress stays in the checkpoint."""
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(queue_dir)
    query = (
        stream.writeStream.foreachBatch(lambda batch, _: handle(batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_to_silver(spark: SparkSession, wh: Warehouse, queue_dir: str, checkpoint: str) -> None:
    """Drain everything pending in ``queue_dir`` into silver, then stop."""
    drain_queue(spark, queue_dir, checkpoint, lambda batch: handle_messages(wh, batch))


def load_messages(wh: Warehouse, messages: DataFrame) -> None:
    """Bring one set of messages into silver, the star and its summaries.

    The load takes all silver rows above its high-water mark, so rows of a
    set that stopped between both stages reach the star with the next one.
    """
    run_id = uuid.uuid4().hex
    run_stage(wh, run_id, "transform", lambda: (handle_messages(wh, messages, run_id).stored, True))
    run_stage(wh, run_id, "load", lambda: (load_star(wh, run_id).facts, True))


def stream_to_star(spark: SparkSession, wh: Warehouse, queue_dir: str, checkpoint: str) -> None:
    """Drain everything pending in ``queue_dir`` into the star, then stop."""
    drain_queue(spark, queue_dir, checkpoint, lambda batch: load_messages(wh, batch))


def stream_state_counts(spark: SparkSession, wh: Warehouse, checkpoint: str) -> None:
    """Keep running accident and death counts per state over the silver stream.

    The aggregation state lives in the checkpoint; each micro-batch publishes
    the complete counts as a new version of ``state_counts``.
    """
    silver = spark.readStream.schema(wh.schema("silver")).parquet(wh.path("silver"))
    counts = silver.where(F.col("uf").isNotNull()).groupBy("uf").agg(
        F.count(F.lit(1)).alias("accidents"), F.sum("mortos").cast("long").alias("deaths")
    )
    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, _: wh.replace_summary("state_counts", batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
