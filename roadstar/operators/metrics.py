"""Run metrics over the run log and the reject log.

Every metric is one grouped aggregate; rows recorded twice (identical in
every column) are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.model import DURATION_BUCKETS


def error_counts(rejects: DataFrame) -> DataFrame:
    """Rejects by (stage, error_type), plus one total row per stage."""
    distinct = rejects.distinct()
    by_type = distinct.groupBy("stage", "error_type").agg(F.count(F.lit(1)).alias("errors"))
    by_stage = by_type.groupBy("stage").agg(F.sum("errors").alias("errors")).select(
        "stage", F.lit(None).cast("string").alias("error_type"), "errors"
    )
    return by_type.unionByName(by_stage).select("stage", "error_type", F.col("errors").cast("long"))


def stage_durations(run_log: DataFrame, buckets: list[int] | None = None) -> DataFrame:
    """Cumulative duration histogram per stage with fixed bucket bounds."""
    buckets = buckets or DURATION_BUCKETS
    d = F.col("duration_s")
    rows = run_log.distinct().where(d.isNotNull())
    return rows.groupBy("stage").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.sum(d).alias("sum_s"),
        *[F.count_if(d <= b).cast("long").alias(f"le_{b}") for b in buckets],
        F.count(F.lit(1)).cast("long").alias("le_inf"),
    )


def last_success(run_log: DataFrame) -> DataFrame:
    """Latest successful finish time of each stage."""
    return run_log.where(F.col("ok")).groupBy("stage").agg(F.max("finished_at").alias("last_success"))


def stage_duration_quantiles(run_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of each stage's durations, exact n.

    ``percentile_approx`` keeps a bounded summary per stage and returns an
    observed value whose rank is within ``n / accuracy`` of the target.
    """
    d = F.col("duration_s")
    rows = run_log.distinct().where(d.isNotNull())
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("stage").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("q")).select(
        "stage", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
