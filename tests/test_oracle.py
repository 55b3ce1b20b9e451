"""Jobs against the reference SQL, run in DuckDB over the same landed tables."""

import pytest

from oracle import assert_same
from roadstar.plans import silver, silver_sql, star, star_sql

SILVER_CASES = [
    (silver.parse_date, silver_sql.PARSE_DATE_SQL),
    (silver.parse_time, silver_sql.PARSE_TIME_SQL),
    (silver.coerce_counts, silver_sql.COERCE_COUNTS_SQL),
    (silver.parse_decimal_comma, silver_sql.PARSE_DECIMAL_COMMA_SQL),
    (silver.normalize_state, silver_sql.NORMALIZE_STATE_SQL),
    (silver.clean_text, silver_sql.CLEAN_TEXT_SQL),
    (silver.null_markers, silver_sql.NULL_MARKERS_SQL),
    (silver.drop_undated, silver_sql.DROP_UNDATED_SQL),
    (silver.scan_silver, silver_sql.SCAN_SILVER_SQL),
]


@pytest.mark.parametrize("job,sql", SILVER_CASES, ids=[j.__name__ for j, _ in SILVER_CASES])
def test_silver_jobs(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


@pytest.fixture(scope="module")
def star_wh(spark, odd_dir):
    return star.star_warehouse(spark, odd_dir, "oracle-tests")


STAR_TABLES = [
    ("dim_tempo", star_sql.DIM_TIME_SQL),
    ("dim_causa", star_sql.DIM_CAUSE_SQL),
    ("dim_tipo_acidente", star_sql.DIM_TYPE_SQL),
    ("dim_localizacao", star_sql.DIM_LOCATION_SQL),
    ("dim_condicao", star_sql.DIM_CONDITION_SQL),
    ("mv_resumo_uf_ano", star_sql.SUMMARY_STATE_YEAR_SQL),
    ("mv_top_causas", star_sql.SUMMARY_CAUSE_YEAR_SQL),
]


@pytest.mark.parametrize("table,sql", STAR_TABLES, ids=[t for t, _ in STAR_TABLES])
def test_star_tables(star_wh, odd_dir, table, sql):
    assert_same(star_wh.read(table), sql, odd_dir)


def test_fact(star_wh, odd_dir):
    fact = star_wh.read("fato_acidente")
    assert_same(fact, star_sql.FACT_SQL, odd_dir, [c for c in fact.columns if c != "loaded_at"])


def test_details_and_pages(star_wh, odd_dir):
    from roadstar.operators import reports

    details = star.details(star_wh)
    assert_same(details, star_sql.INCIDENT_DETAILS_SQL, odd_dir)
    assert_same(reports.page_keyset(details, 1000, 500, "pr"), star_sql.PAGE_KEYSET_SQL, odd_dir)
    assert_same(reports.page_offset(details, 1000, 500), star_sql.PAGE_OFFSET_SQL, odd_dir)
    assert_same(reports.filter_state(details, "Pr"), star_sql.FILTER_STATE_SQL, odd_dir)


def test_reports(star_wh, odd_dir):
    from roadstar.operators import reports

    assert_same(reports.report_state_year(star_wh.read("mv_resumo_uf_ano"), 2022), star_sql.REPORT_STATE_YEAR_SQL, odd_dir)
    assert_same(reports.filter_year(star_wh.read("mv_resumo_uf_ano"), 2021), star_sql.FILTER_YEAR_SQL, odd_dir)
    assert_same(reports.top_causes(star_wh.read("mv_top_causas"), None, 10), star_sql.TOP_CAUSES_SQL, odd_dir)


def test_row_keys(spark, odd_dir):
    assert_same(star.lookup_keys(spark, odd_dir), star_sql.LOOKUP_KEYS_SQL, odd_dir)
    assert_same(star.lookup_location(spark, odd_dir), star_sql.LOOKUP_LOCATION_SQL, odd_dir)
    assert_same(star.lookup_condition(spark, odd_dir), star_sql.LOOKUP_CONDITION_SQL, odd_dir)
    assert_same(star.location_key(spark, odd_dir), star_sql.LOCATION_KEY_SQL, odd_dir)
    assert_same(star.fill_unknown(spark, odd_dir), star_sql.FILL_UNKNOWN_SQL, odd_dir)


def test_approximate_jobs_within_bounds(spark, odd_dir):
    import duckdb

    from roadstar.model import RAW_VALUE_COLUMNS
    from roadstar.plans import analytics, monitoring, silver_sql

    con = duckdb.connect()
    con.execute(f"CREATE VIEW accident_rows AS SELECT * FROM '{odd_dir}/accident_rows.parquet'")
    exact = {c: con.execute(f"SELECT count(DISTINCT {c}) FROM accident_rows").fetchone()[0] for c in RAW_VALUE_COLUMNS}
    for r in analytics.column_profile_approx(spark, odd_dir).collect():
        assert abs(r["approx_distinct"] - exact[r["column_name"]]) <= 0.05 * exact[r["column_name"]]
    locs = dict(con.execute(
        f"SELECT uf, count(DISTINCT (municipio, br, km)) FROM ({silver_sql.SILVER_SQL}) WHERE uf IS NOT NULL GROUP BY uf"
    ).fetchall())
    for r in analytics.distinct_locations_approx(spark, odd_dir).collect():
        assert abs(r["approx_locations"] - locs[r["uf"]]) <= 0.02 * locs[r["uf"]]
    con.execute(f"CREATE VIEW run_log AS SELECT * FROM '{odd_dir}/run_log.parquet'")
    for r in monitoring.stage_duration_quantiles(spark, odd_dir).collect():
        durations = [x[0] for x in con.execute(
            "SELECT duration_s FROM (SELECT DISTINCT * FROM run_log) WHERE duration_s IS NOT NULL AND stage = ? "
            "ORDER BY duration_s", [r["stage"]]).fetchall()]
        n = len(durations)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            import math

            target = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(durations) if d == v]
            assert any(abs(rk - target) <= 0.01 * n + 1 for rk in ranks)


def test_monthly_trend(star_wh, odd_dir):
    from roadstar.operators.star import monthly_trend

    assert_same(monthly_trend(star_wh.read("fato_acidente"), star_wh.read("dim_tempo")), star_sql.MONTHLY_TREND_SQL, odd_dir)


def test_integrity_checks(spark, odd_dir):
    assert_same(star.check_foreign_keys(spark, odd_dir), star_sql.CHECK_FOREIGN_KEYS_SQL, odd_dir)
    assert_same(star.check_unique_keys(spark, odd_dir), star_sql.CHECK_UNIQUE_KEYS_SQL, odd_dir)


def test_scan_years(spark, odd_dir):
    from roadstar.plans import audit_sql, sources

    assert_same(sources.scan_years(spark, odd_dir), audit_sql.SCAN_YEARS_SQL, odd_dir)
