"""Analytical jobs over cleaned accidents and landed rows.

Each function takes a Spark session and the folder holding the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.operators import analytics, chains, circumstances, places, risk, spellings
from roadstar.operators.cleaning import POSITION, distinct_positions
from roadstar.plans.inputs import read_input
from roadstar.plans.silver import silver_warehouse
from roadstar.plans.star import star_warehouse


def critical_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 deadliest 10-km highway stretches."""
    return analytics.critical_stretches(silver_warehouse(spark, data_dir, "critical_stretches").read("silver"))


def riskiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents and deaths by hour of day."""
    return analytics.riskiest_hours(silver_warehouse(spark, data_dir, "riskiest_hours").read("silver"))


def deaths_by_weekday_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents and deaths by weekday and daylight phase."""
    return analytics.deaths_by_weekday_phase(silver_warehouse(spark, data_dir, "weekday_phase").read("silver"))


def weather_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident severity by weather condition."""
    return analytics.weather_severity(silver_warehouse(spark, data_dir, "weather_severity").read("silver"))


def late_report_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: accidents of other years and the longest landing lag."""
    silver = silver_warehouse(spark, data_dir, "late_report_lag").read("silver")
    return analytics.late_report_lag(silver, read_input(spark, data_dir, "accident_rows"))


def duplicate_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: repeated landings and repeated content."""
    return analytics.duplicate_row_audit(read_input(spark, data_dir, "accident_rows"))


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: exact non-null and approximate distinct counts."""
    return analytics.column_profile(read_input(spark, data_dir, "accident_rows"))


def distinct_locations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: rows and an estimate of distinct locations."""
    silver = silver_warehouse(spark, data_dir, "distinct_locations").read("silver")
    return analytics.distinct_locations(silver)


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: landed positions against silver, rejects and facts."""
    wh = star_warehouse(spark, data_dir, "reconcile_layers")
    positions = (
        distinct_positions(read_input(spark, data_dir, "accident_rows").select(*POSITION))
        .groupBy("source_file").agg(F.count(F.lit(1)).alias("positions"))
    )
    rejects = (
        wh.read("rejects").where(F.col("stage") == "transform").select("source_file", "source_row", "error_type").distinct()
        .groupBy("source_file")
        .agg(F.count_if(F.col("error_type") == "no_date").alias("no_date"),
             F.count_if(F.col("error_type") == "overflow").alias("overflow"))
    )
    silver = wh.read("silver").select("id", "source_file", "uf")
    fact = wh.read("fato_acidente").select(F.col("source_id").alias("id"))
    silver_counts = silver.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("silver_rows"), F.count_if(F.col("uf").isNull()).alias("no_location")
    )
    fact_counts = silver.join(fact, "id", "left_semi").groupBy("source_file").agg(F.count(F.lit(1)).alias("fact_rows"))
    out = positions.join(rejects, "source_file", "left").join(silver_counts, "source_file", "left").join(
        fact_counts, "source_file", "left"
    )
    return out.select(
        "source_file",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["positions", "no_date", "overflow", "silver_rows", "no_location", "fact_rows"]],
    )


def stretch_hours_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents and deaths by 10-km stretch and hour of day."""
    return analytics.stretch_hours_heatmap(silver_warehouse(spark, data_dir, "stretch_hours").read("silver"))


def stretch_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 10-km stretch year by year, with its predominant cause."""
    return analytics.stretch_year_trend(silver_warehouse(spark, data_dir, "stretch_years").read("silver"))


def fatal_accident_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each accident from 2023 on was to be fatal, learned from the earlier ones."""
    wh = silver_warehouse(spark, data_dir, "fatal_accident_risk")
    silver = wh.read("silver")
    past, later = (silver.where(c) for c in (F.col("data_inversa") < "2023-01-01", F.col("data_inversa") >= "2023-01-01"))
    scored = risk.score_risk(later, risk.fit_risk(past, wh.path("models/fatal_risk")))
    return scored.select(*POSITION, (F.col("mortos") > 0).alias("fatal"), "probability")


def locate_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place on the map for every accident, if need be that of the nearest one on its highway."""
    return places.locate_accidents(silver_warehouse(spark, data_dir, "locate_accidents").read("silver"))


def accident_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents that followed one another closely on the same road."""
    return chains.accident_chains(silver_warehouse(spark, data_dir, "accident_chains").read("silver"))


def unify_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of municipalities, causes and types, with the usual one of each."""
    return spellings.unify_spellings(silver_warehouse(spark, data_dir, "unify_spellings").read("silver"))


def fatal_circumstances(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often accidents are fatal under every frequent combination of circumstances."""
    return circumstances.fatal_circumstances(silver_warehouse(spark, data_dir, "fatal_circumstances").read("silver"))
