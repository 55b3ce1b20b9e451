"""Cleaning and typing of raw accident records into silver rows.

One projection types all 29 columns, so the whole cleaner is a single
whole-stage-code-generated scan that works the same on batch and streaming
frames. Rows are then split by outcome: clean, undated or overflowing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstar.functions import (
    clean_text,
    coerce_count,
    normalize_state,
    null_markers,
    parse_date,
    parse_decimal_comma,
    parse_time,
)
from roadstar.functions.text import only_blanks, strip_known
from roadstar.model import (
    CONDITION_COLUMNS,
    COUNT_COLUMNS,
    DECIMAL_COLUMNS,
    EXPECTED_COLUMNS,
    NULL_TOKENS,
    RAW_VALUE_COLUMNS,
    TEXT_COLUMNS,
    UNKNOWN,
)
from roadstar.operators.keys import bucket_of, together

POSITION = ["source_file", "source_row"]

OK, NO_DATE, OVERFLOW = "ok", "no_date", "overflow"


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per file position, the earliest landed copy.

    The rows shuffle on the position, which is also the key of the
    anti-join against stored positions that follows, so both share one
    shuffle of the landed rows.
    """
    order = [F.col("ingested_at")] if "ingested_at" in df.columns else [F.lit(1)]
    first = Window.partitionBy(*POSITION).orderBy(*order)
    return df.withColumn("_copy", F.row_number().over(first)).where(F.col("_copy") == 1).drop("_copy")


def first_copies(rows: DataFrame, known: DataFrame, arrived: Column | None = None) -> DataFrame:
    """The earliest landed copy of each position that is not in ``known``.

    With ``arrived`` only positions whose earliest copy meets that condition
    stay. Copies, known positions and, later on, keys are told by bucket of
    consecutive positions, so the rows are shuffled once for all of them; they
    keep their ``_key_bucket``.
    """
    if arrived is not None:
        rows = rows.where(F.coalesce(arrived, F.lit(True)))
    placed = known.select(*POSITION).where(F.col("source_file").isNotNull() & F.col("source_row").isNotNull())
    both = rows.withColumn("_known", F.lit(False)).unionByName(placed.withColumn("_known", F.lit(True)), allowMissingColumns=True)
    order = [F.desc("_known"), *([F.col("ingested_at")] if "ingested_at" in rows.columns else [])]
    first = Window.partitionBy("source_file", "_key_bucket", "source_row").orderBy(*order)
    fresh = together(both, POSITION).withColumn("_copy", F.row_number().over(first)).where((F.col("_copy") == 1) & ~F.col("_known"))
    return (fresh if arrived is None else fresh.where(arrived)).drop("_copy", "_known")


def with_news(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Rows of those buckets of positions that hold one not in ``known``; the others need not be moved to find nothing new."""
    fresh = rows.select(*POSITION).join(known, POSITION, "left_anti")
    news = fresh.select(F.col("source_file").alias("_file"), bucket_of("source_row").alias("_bucket")).distinct()
    same = rows["source_file"].eqNullSafe(news["_file"]) & bucket_of("source_row").eqNullSafe(news["_bucket"])
    return rows.join(F.broadcast(news), same, "left_semi")


JOINED_TEXTS = ["horario", *TEXT_COLUMNS]
SEPARATOR, ABSENT = "\x1f", "\x00"


def join_texts(rows: DataFrame) -> DataFrame:
    """Carry the text columns of cleaned rows as one text, which takes far less room in a shuffle.

    Rows whose texts could not be told apart again carry them as an array.
    """
    whole = F.concat_ws("", *JOINED_TEXTS)
    joined = F.concat_ws(SEPARATOR, *[F.coalesce(F.col(c), F.lit(ABSENT)) for c in JOINED_TEXTS])
    plain = F.is_valid_utf8(joined) & ~whole.contains(SEPARATOR) & ~whole.contains(ABSENT)
    others = [c for c in rows.columns if c not in JOINED_TEXTS]
    return rows.select(*others, F.when(plain, joined).alias("_joined"), F.when(~plain, F.array(*JOINED_TEXTS)).alias("_apart"))


def split_texts(rows: DataFrame) -> DataFrame:
    """Undo ``join_texts``."""
    others = [c for c in rows.columns if c not in ("_joined", "_apart")]
    texts = rows.select(*others, F.coalesce("_apart", F.split("_joined", SEPARATOR, -1)).alias("_texts"), F.col("_apart").isNotNull().alias("_kept"))
    one = {c: F.get("_texts", F.lit(i)) for i, c in enumerate(JOINED_TEXTS)}
    return texts.select(*others, *[F.when(F.col("_kept") | (t != ABSENT), t).alias(c) for c, t in one.items()])


def conform_columns(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus the 29 expected columns in order, missing ones null."""
    present = set(df.columns)
    cols = [F.col(c) for c in keep or []]
    for c in EXPECTED_COLUMNS:
        cols.append(F.col(c).cast("string") if c in present else F.lit(None).cast("string").alias(c))
    return df.select(*cols)


def apply_null_markers(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace exact missing-value tokens with null in the given columns."""
    targets = set(columns or RAW_VALUE_COLUMNS)
    return df.select(*[null_markers(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def _typed(c: str) -> Column:
    if c == "data_inversa":
        return parse_date(c, stripped=True)
    if c == "horario":
        return parse_time(c, stripped=True)
    if c == "uf":
        return normalize_state(c, stripped=True)
    if c in TEXT_COLUMNS:
        return clean_text(c, stripped=True)
    if c in COUNT_COLUMNS:
        return coerce_count(c, stripped=True)
    if c in DECIMAL_COLUMNS:
        return parse_decimal_comma(c, *DECIMAL_COLUMNS[c], stripped=True)
    raise ValueError(c)


def clean_records(df: DataFrame, keep_raw: bool = True) -> DataFrame:
    """Type the 29 raw text columns and flag the outcome of each row.

    Other columns pass through. Adds ``outcome``: ``no_date`` when the date
    does not parse (whatever else is wrong), ``overflow`` when a dated row has
    a count or decimal too large for its type, else ``ok``. With ``keep_raw``
    the raw text of rows that are not ``ok`` survives as ``raw_record`` (JSON)
    for reject payloads.
    """
    passthrough = [c for c in df.columns if c not in EXPECTED_COLUMNS]
    # Each text is stripped once, in a projection of its own, as its type needs it several times.
    # One look at the whole row tells whether its texts hold any white space but plain blanks.
    looked = df.withColumn("_blanks", only_blanks(F.concat_ws("", *[F.col(c) for c in EXPECTED_COLUMNS])))
    texts = looked.select(
        *passthrough,
        *[F.when(~F.col(c).isin(NULL_TOKENS), strip_known(c, F.col("_blanks"))).alias(c) for c in EXPECTED_COLUMNS],
        *([F.struct(*EXPECTED_COLUMNS).alias("_raw")] if keep_raw else []),
    )
    staged = texts.select(*passthrough, *[_typed(c).alias(c) for c in EXPECTED_COLUMNS], *(["_raw"] if keep_raw else []))
    overflow = F.lit(False)
    for c in COUNT_COLUMNS + list(DECIMAL_COLUMNS):
        overflow = overflow | F.col(f"{c}.overflow")
    outcome = (
        F.when(F.col("data_inversa").isNull(), F.lit(NO_DATE))
        .when(overflow, F.lit(OVERFLOW))
        .otherwise(F.lit(OK))
    )
    flat = [
        F.col(f"{c}.value").alias(c) if c in COUNT_COLUMNS or c in DECIMAL_COLUMNS else F.col(c)
        for c in EXPECTED_COLUMNS
    ]
    raw = F.when(outcome != OK, F.to_json("_raw", {"ignoreNullFields": "false"})).alias("raw_record")
    return staged.select(*passthrough, *flat, *([raw] if keep_raw else []), outcome.alias("outcome"))


def fill_unknown(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null road conditions become 'Ignorado' (gold layer only)."""
    targets = set(columns or CONDITION_COLUMNS)
    return df.select(
        *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) if c in targets else F.col(c) for c in df.columns]
    )
