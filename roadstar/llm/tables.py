"""Shared steps of the corpus jobs: stored intermediate tables and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar.session import stored

__all__ = ["bounded_sample", "held_out", "labelled", "stored"]


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def bounded_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About `rows` rows of a table at most, chosen by a hash of `key`.

    The same rows come out in every run. The choice needs one count and no
    sort, and tables up to `rows` rows are taken whole.
    """
    n = df.count()
    if n <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int(rows / n * (1 << 30)))


def labelled(labels: DataFrame, label: str) -> DataFrame:
    """One row per labelled document: doc_id and `label` as 0 or 1.

    Rows without an id or a label are left out; where rows of one document
    disagree, the label is 1.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    return known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
