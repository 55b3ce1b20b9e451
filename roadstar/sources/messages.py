"""Queue messages: JSON arrays of up to 500 records between landing and cleaning.

Packing groups each file's rows into consecutive batches; unpacking parses
each body once with ``from_json`` into ``array<map<string,string>>`` and
explodes it. A message counts once per id, as redeliveries repeat its body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstar.functions import normalize_name
from roadstar.model import EXPECTED_COLUMNS, MESSAGE_SIZE, RAW_VALUE_COLUMNS
from roadstar.operators.keys import assign_dense_keys, bucket_of

RECORDS = "array<map<string,string>>"
JSON_SPACE = " \t\n\r"


def object_pattern(depth: int) -> str:
    """A JSON object as written, with inner objects down to ``depth``; braces inside strings do not count."""
    inner = rf"|{object_pattern(depth - 1)}" if depth else ""
    return rf'\{{(?:[^"{{}}]++|"(?:[^"\\]++|\\.)*+"{inner})*+\}}'


RECORD = object_pattern(4)


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per message id: its earliest delivery."""
    first = Window.partitionBy("message_id").orderBy(F.col("published_at"), F.col("delivery"))
    return messages.withColumn("_d", F.row_number().over(first)).where(F.col("_d") == 1).drop("_d")


def parse_bodies(messages: DataFrame) -> DataFrame:
    """Add ``records`` (the parsed array), ``texts`` (each record's JSON) and ``good``.

    A body is good when it parses as a JSON array whose elements are all
    objects, the empty array included, with or without white space around
    it. Text after the closing bracket makes it bad.
    """
    # Inside an object, a body with anything after its array does not parse.
    records = F.from_json(F.concat(F.lit('{"records":'), F.col("body"), F.lit("}")), f"records {RECORDS}")["records"]
    trimmed = F.btrim(F.col("body"), F.lit(JSON_SPACE))
    closed = trimmed.startswith("[") & trimmed.endswith("]")
    good = closed & records.isNotNull() & F.forall(records, lambda r: r.isNotNull())
    written = F.regexp_extract_all(F.col("body"), F.lit(RECORD), F.lit(0))
    # Objects nested deeper leave braces behind; the parser tells them apart, but drops white space.
    flat = ~F.regexp_replace(F.col("body"), RECORD, "").contains("{")
    texts = F.when(flat, written).otherwise(F.from_json(F.col("body"), "array<string>"))
    return messages.select(
        "*", records.alias("records"), texts.alias("texts"), F.coalesce(good, F.lit(False)).alias("good")
    )


def unpack(messages: DataFrame) -> DataFrame:
    """One row per record of each good message (first delivery only).

    ``fields`` maps every key, exactly as written, to its text.
    """
    parsed = parse_bodies(first_deliveries(messages)).where(F.col("good"))
    return parsed.select("message_id", "published_at", F.posexplode("records").alias("pos", "fields")).select(
        "message_id",
        "published_at",
        (F.col("pos") + 1).cast("int").alias("record_no"),
        F.col("fields")["_source_file"].alias("source_file"),
        F.col("fields")["source_row"].try_cast("double").cast("long").alias("source_row"),
        "fields",
    )


def conform_records(records: DataFrame, keep: list[str]) -> DataFrame:
    """Records with the 29 expected columns taken by normalized key."""
    norm = F.transform(F.map_keys("fields"), lambda k: normalize_name(k))
    vals = F.map_values("fields")
    cols = []
    for c in EXPECTED_COLUMNS:
        idx = F.array_position(norm, c)
        cols.append(F.when(idx > 0, F.element_at(vals, idx.cast("int"))).alias(c))
    return records.select(*keep, *cols)


def pack(rows: DataFrame, size: int = MESSAGE_SIZE) -> DataFrame:
    """Pack each file's positions, in order, into batches of ``size`` records.

    A position that landed several times counts once, with its earliest copy.
    The positions alone are numbered first. That tells where batches begin, so
    that the records, which are much larger, are shuffled once, in stretches of
    whole batches. The table of stretches has one row per 65,000 positions.
    """
    rows = rows.where(F.col("source_file").isNotNull() & F.col("source_row").isNotNull())
    ranked = assign_dense_keys(rows.select("source_file", "source_row").distinct(), ["source_file", "source_row"], "_rank", partition_cols=["source_file"])
    begins = F.when((F.col("_rank") - 1) % size == 0, F.struct("source_row", F.floor((F.col("_rank") - 1) / size).alias("batches")))
    earlier = Window.partitionBy("source_file").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    stretches = ranked.groupBy("source_file", bucket_of("source_row").alias("_bucket")).agg(F.min(begins).alias("_own"))
    stretches = stretches.withColumn("_before", F.last("_own", ignorenulls=True).over(earlier))
    begun = F.when(F.col("source_row") >= F.col("_own.source_row"), F.col("_own.batches")).otherwise(F.col("_before.batches"))
    placed = rows.withColumn("_bucket", bucket_of("source_row")).join(F.broadcast(stretches), ["source_file", "_bucket"])
    placed = placed.withColumn("_begun", begun).repartition("source_file", "_begun")

    stretch = ["source_file", "_begun"]
    copy = Window.partitionBy(*stretch, "source_row").orderBy(F.col("ingested_at") if "ingested_at" in rows.columns else F.lit(1))
    first = placed.withColumn("_copy", F.row_number().over(copy)).where(F.col("_copy") == 1)
    place = F.row_number().over(Window.partitionBy(*stretch).orderBy("source_row"))
    year = F.regexp_extract(F.col("source_file"), r"(\d{4})", 1)
    record = F.to_json(F.struct(
        *[F.col(c) for c in RAW_VALUE_COLUMNS],
        year.alias("_source_year"),
        F.col("source_file").alias("_source_file"),
        F.col("source_row").alias("source_row"),
    ), {"ignoreNullFields": "false"})
    batched = first.select(*stretch, F.floor((place - 1) / size).alias("_batch"), F.struct(F.col("source_row").alias("k"), record.alias("r")).alias("item"))
    grouped = batched.groupBy(*stretch, "_batch").agg(F.array_sort(F.collect_list("item")).alias("items"))
    return grouped.select(
        "source_file",
        (F.col("_begun") + F.col("_batch") + 1).cast("int").alias("batch_no"),
        F.size("items").cast("int").alias("n_records"),
        F.col("items")[0]["k"].cast("long").alias("first_source_row"),
        F.element_at("items", -1)["k"].cast("long").alias("last_source_row"),
        F.concat(F.lit("["), F.array_join("items.r", ","), F.lit("]")).alias("body"),
    )
