"""Yearly accident files: raw Latin-1 lines split by each file's own header.

Lines arrive as ``(source_file, line_no, line)`` with ``line`` the raw bytes
of one line (header excluded), and headers as a small catalogue
``(source_file, ano, header, ...)``. Splitting is a single JVM regex per
line; the catalogue, one row per yearly file, is broadcast to the lines.

Files of different years may order, spell or pad their columns differently,
so fields are bound to columns by normalized header name, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.functions import normalize_name, split_line
from roadstar.model import EXPECTED_COLUMNS, NULL_TOKENS
from roadstar.sources.records import line_text

LINE_COLUMNS = ["source_file", "source_row", "n_fields", "n_header", "line", "names", "values", "ano"]


def file_name(year: int) -> str:
    """Name of the yearly file of ``year``."""
    return f"acidentes_{year}.csv"


def distinct_names(names: F.Column) -> F.Column:
    """Names in which the second and later of equal ones get ``.1``, ``.2``, and so on.

    A numbered name that the header already has is passed over.
    """
    def add(done: F.Column, name: F.Column) -> F.Column:
        numbered = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.concat(name, F.lit("."), i.cast("string")))
        free = F.filter(numbered, lambda n: ~F.array_contains(done, n) & ~F.array_contains(names, n))
        return F.array_append(done, F.when(F.array_contains(done, name), F.element_at(free, 1)).otherwise(name))

    return F.aggregate(names, F.array().cast("array<string>"), add)


def headers(source_files: DataFrame) -> DataFrame:
    """One row per file with a header: names as written, repeats numbered, and normalized.

    A catalogue that already holds the ``names`` of its files keeps them.
    """
    names = F.col("names") if "names" in source_files.columns else distinct_names(F.split(F.col("header"), ";"))
    return source_files.where(F.col("header").isNotNull()).select(
        "source_file",
        F.col("ano").cast("int").alias("ano"),
        names.alias("names"),
        F.transform(names, lambda n: normalize_name(n)).alias("columns"),
        F.size(names).alias("n_header"),
    )


def header_positions(source_files: DataFrame) -> DataFrame:
    """One row per header position: raw name and normalized column name."""
    named = source_files.where(F.col("header").isNotNull())
    return named.select("source_file", F.posexplode(F.split("header", ";")).alias("pos", "raw_name")).select(
        "source_file",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        normalize_name("raw_name").alias("column_name"),
    )


def split_lines(csv_lines: DataFrame, source_files: DataFrame) -> DataFrame:
    """Non-blank lines of files with a header, split into unquoted fields.

    Adds ``n_fields`` (fields on the line), ``n_header``, the header
    ``names`` and ``columns`` (normalized), and the file's year ``ano``.
    """
    text = line_text(csv_lines)
    lines = csv_lines.select(
        "source_file",
        F.col("line_no").cast("long").alias("source_row"),
        text.alias("line"),
    ).where(F.trim(F.col("line")) != "")
    # The catalogue has one row per yearly file: a proven small side.
    lines = lines.join(F.broadcast(headers(source_files)), "source_file", "inner")
    fields = split_line("line")
    return lines.select("*", fields.alias("fields")).withColumn("n_fields", F.size("fields"))


def _padded_values(fields: str = "fields", n_header: str = "n_header") -> F.Column:
    """Field texts aligned to the header: empty fields and missing ones null."""
    return F.transform(
        F.sequence(F.lit(1), F.col(n_header)),
        lambda i: F.when(i <= F.size(F.col(fields)), F.nullif(F.element_at(F.col(fields), i), F.lit(""))),
    )


def scan_csv(csv_lines: DataFrame, source_files: DataFrame) -> DataFrame:
    """Rows of every line with at most its header's field count.

    ``fields`` maps each header name as written to the field's text; header
    positions beyond a short line and empty fields map to null.
    """
    split = split_lines(csv_lines, source_files).where(F.col("n_fields") <= F.col("n_header"))
    return split.select(
        "source_file",
        "source_row",
        F.map_from_arrays(F.col("names"), _padded_values()).alias("fields"),
    )


def skip_bad_lines(csv_lines: DataFrame, source_files: DataFrame) -> DataFrame:
    """Lines with more fields than their header: the lines the reader drops."""
    split = split_lines(csv_lines, source_files).where(F.col("n_fields") > F.col("n_header"))
    return split.select(
        "source_file", "source_row", F.col("n_fields").cast("int"), F.col("n_header").cast("int"), "line"
    )


def conform_lines(csv_lines: DataFrame, source_files: DataFrame) -> DataFrame:
    """Readable lines with the 29 expected columns bound by normalized name.

    A column absent from the file's header is null; other fields (such as
    the accident number or extra columns) are dropped. Values stay verbatim.
    """
    split = split_lines(csv_lines, source_files).where(F.col("n_fields") <= F.col("n_header"))
    values = _padded_values()
    staged = split.select("source_file", "source_row", "ano", "columns", values.alias("values"))
    cols = []
    for c in EXPECTED_COLUMNS:
        idx = F.array_position(F.col("columns"), c)
        cols.append(F.when(idx > 0, F.element_at(F.col("values"), idx.cast("int"))).alias(c))
    return staged.select("source_file", "source_row", *cols)


def add_lineage(csv_lines: DataFrame, source_files: DataFrame) -> DataFrame:
    """Readable lines tagged with the requested year and the file's base name."""
    split = split_lines(csv_lines, source_files).where(F.col("n_fields") <= F.col("n_header"))
    return split.select(
        "source_file",
        "source_row",
        F.col("ano").cast("string").alias("_source_year"),
        F.regexp_extract(F.col("source_file"), r"([^/\\]+)$", 1).alias("_source_file"),
    )


def resolve_years(spark: SparkSession, source_files: DataFrame, csv_lines: DataFrame, years: list[int]) -> DataFrame:
    """Status of each requested year: 'read', 'empty' or 'missing'.

    ``data_lines`` counts the file's non-blank lines. Only the per-file line
    counts are aggregated, so the result is one row per requested year.
    """
    requested = spark.createDataFrame([(int(y), file_name(int(y))) for y in years], "ano int, source_file string")
    counts = (
        csv_lines.where(F.trim(line_text(csv_lines)) != "")
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("data_lines"))
    )
    catalogue = source_files.select("source_file", F.col("header").isNotNull().alias("has_header"))
    out = requested.join(catalogue, "source_file", "left").join(counts, "source_file", "left")
    status = (
        F.when(~F.coalesce(F.col("has_header"), F.lit(False)), F.lit("missing"))
        .when(F.coalesce(F.col("data_lines"), F.lit(0)) == 0, F.lit("empty"))
        .otherwise(F.lit("read"))
    )
    return out.select(
        "ano",
        "source_file",
        status.alias("status"),
        F.when(status == "read", F.col("data_lines")).otherwise(F.lit(0)).cast("long").alias("data_lines"),
    )


def parse_documents(csv_lines: DataFrame, source_files: DataFrame) -> DataFrame:
    """Every line split once: ``raw_data`` for readable ones, ``bad_line`` for those with too many fields.

    ``raw_data`` is a JSON document keyed by header name as written. Fields
    beyond a short line, empty fields and missing-value tokens are JSON null;
    numbers stay text. Each document also carries the file's year as
    ``_source_year`` and its base name as ``_source_file``.
    """
    values = F.transform(_padded_values(), lambda v: F.when(~v.isin(NULL_TOKENS), v))
    lineage = F.create_map(
        F.lit("_source_year"), F.col("ano").cast("string"),
        F.lit("_source_file"), F.regexp_extract(F.col("source_file"), r"([^/\\]+)$", 1),
    )
    doc = F.to_json(F.map_concat(F.map_from_arrays(F.col("names"), values), lineage))
    readable = F.col("n_fields") <= F.col("n_header")
    return split_lines(csv_lines, source_files).select(
        "source_file", "source_row", F.when(readable, doc).alias("raw_data"), F.when(~readable, F.col("line")).alias("bad_line"))
