"""Reading yearly CSV files from storage into landed lines and a file catalogue.

The text source splits large files across tasks and keeps each line's raw
bytes (cast back to binary, so Latin-1 text is not altered), carriage returns
included. Line numbers
come from counting lines per file split and adding a running total over the
splits of each file, so no file ever passes through a single task.
Blank lines are kept so that numbering matches the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar.functions import decode_latin1, split_line
from roadstar.sources.records import join_quoted_lines, line_text
from roadstar.sources.yearly_files import distinct_names, file_name


def read_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Every line of the given files: ``source_file`` (base name), ``line_no``, ``line`` bytes."""
    raw = spark.read.text(paths, lineSep="\n").select(
        F.col("value").cast("binary").alias("line"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("ordinal"),
    )
    in_split = Window.partitionBy("source_file", "block").orderBy("ordinal")
    ranked = raw.withColumn("rank", F.row_number().over(in_split))
    sizes = ranked.groupBy("source_file", "block").agg(F.max("rank").alias("n"))
    before = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("source_file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return ranked.join(offsets, ["source_file", "block"]).select(
        "source_file", (F.col("offset") + F.col("rank")).cast("long").alias("line_no"), "line"
    )


def split_header(lines: DataFrame, years: list[int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Data lines (line 2 on) and a catalogue with each file's header (line 1).

    The catalogue has one row per file found, plus one with a null header for
    each requested year whose file is absent.
    """
    text = line_text(lines)
    data = lines.where(F.col("line_no") > 1)
    headers = lines.where(F.col("line_no") == 1).select(
        "source_file",
        F.regexp_extract("source_file", r"(\d{4})", 1).cast("int").alias("ano"),
        F.regexp_replace(text, r"\r$", "").alias("header"),
        F.lit("ISO-8859-1").alias("encoding"),
        F.current_timestamp().alias("delivered_at"),
    )
    if years:
        spark = lines.sparkSession
        wanted = spark.createDataFrame([(file_name(y), y) for y in years], "source_file string, ano int")
        absent = wanted.join(headers.select("source_file"), "source_file", "left_anti").select(
            "source_file", "ano", F.lit(None).cast("string").alias("header"),
            F.lit(None).cast("string").alias("encoding"), F.lit(None).cast("timestamp").alias("delivered_at"),
        )
        headers = headers.unionByName(absent)
    return data, headers


def export_records(exports: DataFrame) -> DataFrame:
    """Records of whole files held as bytes: `source_file`, `record_no`, `line_no` and `line`.

    `exports` has `source_file` and `content` in ISO-8859-1.
    """
    texts = exports.select("source_file", F.posexplode(F.split(decode_latin1("content"), "\n")).alias("line_no", "line"))
    return join_quoted_lines(texts)


def split_export_header(records: DataFrame, exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records after the header, numbered from 1 as `line_no`, and a catalogue with each file's column names.

    A column without a name is called after its position, counted from 0.
    """
    data = records.where("record_no > 1").select("source_file", (F.col("record_no") - 1).alias("line_no"), "line")
    named = F.transform(split_line("line"), lambda name, i: F.when(name == "", F.concat(F.lit("Unnamed: "), i.cast("string"))).otherwise(name))
    first = records.where("record_no = 1").select("source_file", F.col("line").alias("header"), distinct_names(named).alias("names"))
    return data, exports.select("source_file", "ano").join(first, "source_file", "left")
