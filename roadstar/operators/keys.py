"""Surrogate keys: dense, ordered and independent of partitioning.

A global ``row_number`` would pull every row through one task, and
``monotonically_increasing_id`` changes with the partitioning. Instead rows
are cut into buckets of at most ``bucket_width`` consecutive order values,
each bucket is numbered in its own task, and a running total over the small
table of bucket sizes gives each bucket its offset.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_BITS = 16  # about 65,000 order values per numbering task


def assign_dense_keys(
    df: DataFrame,
    order_cols: list[str],
    key_col: str,
    base: int | Column = 0,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    partition_cols: list[str] | None = None,
    bucket_by: Column | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add ``key_col`` = base + 1, 2, ... in ascending ``order_cols`` order.

    The order columns must be unique per row and the last one integral. Keys
    are dense, with no gaps or repeats, and equal for any partitioning of the
    input. With ``partition_cols`` (a prefix of ``order_cols``) numbering
    restarts at base + 1 for each of their values, which ranks rows within
    a group without sending a whole group through one task.

    ``bucket_by`` replaces the buckets of the last column by an expression
    that never falls in ``order_cols`` order; the order columns may then have
    any type. Rows that already lie together by bucket, as ``together`` leaves
    them, are not moved again.

    Rows are counted per bucket before they are numbered. ``counted`` names a
    frame with the same order columns, row for row, that is cheaper to count.
    """
    partition_cols = partition_cols or []
    *prefix, last = order_cols
    if bucket_by is None:
        bucket, inner = prefix + ["_key_bucket"], [last]
        bucket_by = bucket_of(last, bucket_bits)
    else:
        bucket, inner = partition_cols + ["_key_bucket"], order_cols

    def staged(rows: DataFrame) -> DataFrame:
        return rows if "_key_bucket" in rows.columns else rows.withColumn("_key_bucket", bucket_by)

    within = Window.partitionBy(*bucket).orderBy(*inner)
    numbered = staged(df).withColumn("_key_rank", F.row_number().over(within))
    sizes = staged(df if counted is None else counted).groupBy(*bucket).agg(F.count(F.lit(1)).alias("_key_size"))
    return continue_ranks(numbered, bucket_offsets(sizes, bucket, partition_cols), bucket, key_col, base)


def bucket_of(column: str, bits: int = DEFAULT_BUCKET_BITS) -> Column:
    """The bucket of consecutive values that an integral column falls in."""
    return F.shiftright(F.col(column).cast("long"), bits)


def together(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Rows with ``_key_bucket``, those of a bucket in one task, so that steps per position or bucket share one shuffle."""
    *prefix, last = order_cols
    return df.withColumn("_key_bucket", bucket_of(last)).repartition(*prefix, "_key_bucket")


def bucket_offsets(sizes: DataFrame, bucket: list[str], partition_cols: list[str] | None = None) -> DataFrame:
    """The number of rows in all earlier buckets, from the table of ``_key_size`` per bucket.

    That table shrinks the data by about 2^bucket_bits, so its running total is
    cheap even in one task.
    """
    running = (
        Window.partitionBy(*(partition_cols or []))
        .orderBy(*[F.col(c) for c in bucket])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return sizes.select(*bucket, F.coalesce(F.sum("_key_size").over(running), F.lit(0)).alias("_key_offset"))


def continue_ranks(ranked: DataFrame, offsets: DataFrame, bucket: list[str], key_col: str, base: int | Column = 0) -> DataFrame:
    """Turn ``_key_rank``, a rank within each bucket, into a key that runs on over all buckets."""
    base_col = base if isinstance(base, Column) else F.lit(base)
    return (
        ranked.join(offsets, bucket, "inner")
        .withColumn(key_col, (base_col + F.col("_key_offset") + F.col("_key_rank")).cast("long"))
        .drop("_key_bucket", "_key_rank", "_key_offset")
    )


def null_safe_condition(left: DataFrame, right: DataFrame, cols: list[str], right_cols: list[str] | None = None) -> Column:
    """Join condition on ``cols`` in which null equals null; ``right_cols`` names them on the right if they differ.

    A hash of several columns comes first, so that a sort of many rows compares
    numbers, and texts only where these are equal.
    """
    pairs = [(left[c], right[r]) for c, r in zip(cols, right_cols or cols)]
    cond = reduce(and_, [a.eqNullSafe(b) for a, b in pairs])
    if len(pairs) == 1 or any(left.schema[c].dataType != right.schema[r].dataType for c, r in zip(cols, right_cols or cols)):
        return cond
    return (F.xxhash64(*[a for a, _ in pairs]) == F.xxhash64(*[b for _, b in pairs])) & cond


def insert_if_absent(candidates: DataFrame, existing: DataFrame, natural_key: list[str]) -> DataFrame:
    """Candidates whose natural key (compared null-safely) is not yet present."""
    keys = existing.select(*natural_key)
    return candidates.join(keys, null_safe_condition(candidates, keys, natural_key), "left_anti")
