"""Jobs that load the accident star and answer the read queries over it.

Each function takes a Spark session and the folder holding the landed tables.
The star is loaded into a new warehouse folder (silver, five dimensions,
fact, summaries, rejects, run log) and the result is read back from the
stored tables, which also cuts the lineage between stages.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.model import CONDITION_COLUMNS, DETAIL_COLUMNS, LOCATION_KEY
from roadstar.operators import reports
from roadstar.operators.cleaning import POSITION, fill_unknown as fill_unknown_op
from roadstar.operators.dimensions import DIMENSIONS
from roadstar.operators.star import attach_keys, broadcast_if_small
from roadstar.operators.star import incident_details as details_op
from roadstar.operators.star import lookup_condition as lookup_condition_op
from roadstar.operators.star import lookup_keys as lookup_keys_op
from roadstar.operators.star import lookup_location as lookup_location_op
from roadstar.operators.star import monthly_trend as monthly_trend_op
from roadstar.operators.star import project_fact as project_fact_op
from roadstar.plans.silver import silver_warehouse
from roadstar.plans.stages import (
    enforce_quality,
    load_star,
    quality_checks,
)
from roadstar.warehouse import Warehouse


def run_load(wh: Warehouse, run_id: str | None = None):
    """Load new silver rows into the star and log the load stage."""
    run_id = run_id or uuid.uuid4().hex
    start = time.time()
    result = load_star(wh, run_id)
    wh.log_stage(run_id, "load", result.facts, time.time() - start, True)
    return result


def star_warehouse(spark: SparkSession, data_dir: str, label: str = "star") -> Warehouse:
    """A new warehouse holding silver and the loaded star for every position."""
    wh = silver_warehouse(spark, data_dir, label)
    run_load(wh)
    return wh


def _dims(wh: Warehouse) -> dict[str, DataFrame]:
    return {spec.table: wh.read(spec.table) for spec in DIMENSIONS}


def details(wh: Warehouse, fact: DataFrame | None = None) -> DataFrame:
    """Detail rows of the whole fact, or of the page of fact rows given."""
    d = _dims(wh)
    return details_op(wh.read("fato_acidente") if fact is None else fact, d["dim_tempo"], d["dim_localizacao"], d["dim_causa"],
                      d["dim_tipo_acidente"], page=fact is not None)


def facts_in_state(wh: Warehouse, uf: str | None) -> DataFrame:
    """Fact rows in key order, of one state or all, without joining any attribute."""
    fact = wh.read("fato_acidente")
    if uf is not None:
        places = reports.filter_state(wh.read("dim_localizacao"), uf).select("sk_localizacao")
        fact = fact.join(places, "sk_localizacao", "left_semi")
    return fact.orderBy("sk_acidente")


# Dimensions -----------------------------------------------------------------

def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension: one member per silver date, with calendar attributes."""
    return star_warehouse(spark, data_dir, "dim_time").read("dim_tempo")


def dim_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cause dimension: one member per distinct cleaned cause."""
    return star_warehouse(spark, data_dir, "dim_cause").read("dim_causa")


def dim_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident-type dimension: one member per distinct cleaned type."""
    return star_warehouse(spark, data_dir, "dim_type").read("dim_tipo_acidente")


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location dimension keyed by (uf, municipio, br, km)."""
    return star_warehouse(spark, data_dir, "dim_location").read("dim_localizacao")


def dim_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road-condition dimension: one member per combination, unknowns filled."""
    return star_warehouse(spark, data_dir, "dim_condition").read("dim_condicao")


# Row-level keys -------------------------------------------------------------

def location_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each silver row's normalized location key."""
    silver = silver_warehouse(spark, data_dir, "location_key").read("silver")
    return silver.select(*POSITION, *LOCATION_KEY)


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each silver row's six road conditions with nulls read as 'Ignorado'."""
    silver = silver_warehouse(spark, data_dir, "fill_unknown").read("silver")
    return fill_unknown_op(silver.select(*POSITION, *CONDITION_COLUMNS))


def lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each silver row's time, cause and type keys."""
    wh = star_warehouse(spark, data_dir, "lookup_keys")
    d = _dims(wh)
    keyed = lookup_keys_op(wh.read("silver"), d["dim_tempo"], d["dim_causa"], d["dim_tipo_acidente"])
    return keyed.select(*POSITION, "sk_tempo", "sk_causa", "sk_tipo")


def lookup_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each silver row's location key, nulls matching nulls."""
    wh = star_warehouse(spark, data_dir, "lookup_location")
    keyed = lookup_location_op(wh.read("silver"), wh.read("dim_localizacao"))
    return keyed.select(*POSITION, "sk_localizacao")


def lookup_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each silver row's road-condition key."""
    wh = star_warehouse(spark, data_dir, "lookup_condition")
    keyed = lookup_condition_op(wh.read("silver"), wh.read("dim_condicao"))
    return keyed.select(*POSITION, "sk_condicao")


def project_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact-shaped rows of keyed silver rows with a time and a location."""
    wh = star_warehouse(spark, data_dir, "project_fact")
    return project_fact_op(attach_keys(wh.read("silver"), {name: broadcast_if_small(dim) for name, dim in _dims(wh).items()}))


# Star, summaries and reads -----------------------------------------------------

def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after loading every silver row."""
    return star_warehouse(spark, data_dir, "load_star_schema").read("fato_acidente")


def incident_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident detail rows: fact joined to its dimensions."""
    return details(star_warehouse(spark, data_dir, "incident_details"))


def summary_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents, deaths, injuries and vehicles by year and state."""
    return star_warehouse(spark, data_dir, "summary_state_year").read("mv_resumo_uf_ano")


def summary_cause_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents and deaths by year and cause."""
    return star_warehouse(spark, data_dir, "summary_cause_year").read("mv_top_causas")


def refresh_summary_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored state-year summary after the load's refresh."""
    return star_warehouse(spark, data_dir, "refresh_summary_tables").read("mv_resumo_uf_ano")


def report_state_year(spark: SparkSession, data_dir: str, ano: int | None = 2022) -> DataFrame:
    """The state-by-year report for 2022, numbered in report order."""
    wh = star_warehouse(spark, data_dir, "report_state_year")
    return reports.report_state_year(wh.read("mv_resumo_uf_ano"), ano)


def top_causes(spark: SparkSession, data_dir: str, ano: int | None = None, limit: int = 10) -> DataFrame:
    """The ten (year, cause) pairs with the most accidents."""
    reports._check_limit(limit, reports.MAX_TOP)
    wh = star_warehouse(spark, data_dir, "top_causes")
    return reports.top_causes(wh.read("mv_top_causas"), ano, limit)


def page_keyset(spark: SparkSession, data_dir: str, after: int = 1000, limit: int = 500, uf: str | None = "pr") -> DataFrame:
    """One page of Paraná accident details after key 1000, with its cursor."""
    reports.check_page(limit, after, uf)
    wh = star_warehouse(spark, data_dir, "page_keyset")
    # The page is cut from the keys first, so only its rows are read whole and meet the dimensions.
    later = F.col("sk_acidente") > after
    page = facts_in_state(wh, uf).where(later).select("sk_acidente").limit(limit)
    rows = wh.read("fato_acidente").where(later).join(F.broadcast(page), "sk_acidente", "left_semi")
    return reports.page_keyset(details(wh, rows), after, limit)


def page_offset(spark: SparkSession, data_dir: str, offset: int = 1000, limit: int = 500, uf: str | None = None) -> DataFrame:
    """One page of accident details after skipping 1000 rows in key order."""
    reports.check_page(limit, offset, uf)
    wh = star_warehouse(spark, data_dir, "page_offset")
    rows = facts_in_state(wh, uf).offset(offset).limit(limit)
    return details(wh, rows).orderBy("sk_acidente")


def filter_state(spark: SparkSession, data_dir: str, uf: str = "pr") -> DataFrame:
    """Every accident detail row of Paraná."""
    reports.check_page(1, 0, uf)
    wh = star_warehouse(spark, data_dir, "filter_state")
    return reports.filter_state(details(wh), uf).select(*DETAIL_COLUMNS)


def filter_year(spark: SparkSession, data_dir: str, ano: int | None = 2021) -> DataFrame:
    """The state-by-year summary rows of 2021."""
    wh = star_warehouse(spark, data_dir, "filter_year")
    return reports.filter_year(wh.read("mv_resumo_uf_ano"), ano)


def register_layer_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register every layer as a view; returns the view names with row counts."""
    wh = star_warehouse(spark, data_dir, "register_layer_views")
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
        for name in wh.register_views()
    ]
    return reduce(DataFrame.unionByName, counts)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents, deaths, injured and vehicles per calendar month, for seasonality."""
    wh = star_warehouse(spark, data_dir, "monthly_trend")
    return monthly_trend_op(wh.read("fato_acidente"), wh.read("dim_tempo"))


# Quality ----------------------------------------------------------------------

def run_quality(wh: Warehouse, run_id: str | None = None, raise_on_failure: bool = True) -> list:
    """Run the three post-load checks, log the quality stage, then fail once.

    All checks run whatever their outcome; a failure raises one
    ``QualityGateError`` naming every failed check with its own count.
    """
    run_id = run_id or uuid.uuid4().hex
    start = time.time()
    rows = quality_checks(wh).collect()  # three rows
    failed = sum(1 for r in rows if not r["passed"])
    wh.log_stage(run_id, "quality", failed, time.time() - start, failed == 0)
    if raise_on_failure:
        enforce_quality(rows)
    return rows


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results of the three post-load checks, one row per check.

    The failed quality stage is logged; the rows are returned rather than
    raised so that a failing gate can be inspected (``run_quality`` raises).
    """
    wh = star_warehouse(spark, data_dir, "quality_gate")
    rows = run_quality(wh, raise_on_failure=False)
    return spark.createDataFrame([tuple(r) for r in rows], "check_name string, observed bigint, passed boolean")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys with no parent row, per reference."""
    from roadstar.operators.quality import foreign_key_violations

    return foreign_key_violations(star_warehouse(spark, data_dir, "check_foreign_keys"))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and null keys, per table and key."""
    from roadstar.operators.quality import unique_key_violations

    return unique_key_violations(star_warehouse(spark, data_dir, "check_unique_keys"))

