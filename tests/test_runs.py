"""Invariants of stored runs: reruns, increments, streams, gates and checks.

Inputs are small rows built here; the accident values are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from roadstar.model import EXPECTED_COLUMNS
from roadstar.plans.stages import QualityGateError, enforce_quality, load_star, quality_checks, store_silver
from roadstar.session import run_folder
from roadstar.warehouse import Warehouse

BASE = {
    "data_inversa": "2022-01-01", "dia_semana": "sábado", "horario": "10:00:00", "uf": "PR", "br": "277",
    "km": "101,5", "municipio": "SERRA DO ANGICO", "causa_acidente": "Chuva", "tipo_acidente": "Colisão",
    "classificacao_acidente": "Sem Vítimas", "fase_dia": "Pleno dia", "sentido_via": "Crescente",
    "condicao_metereologica": "Sol", "tipo_pista": "Simples", "tracado_via": "Reta", "uso_solo": "Não",
    "pessoas": "1", "mortos": "0", "feridos_graves": "0", "feridos_leves": "0", "ilesos": "1", "ignorados": "0",
    "feridos": "0", "veiculos": "1", "latitude": "-25,1", "longitude": "-49,2", "regional": "SR-PR",
    "delegacia": "DEL-1", "uop": "UOP-1",
}


def rows_frame(spark, rows):
    """Landed rows: (source_file, source_row, overrides) -> frame of text columns."""
    data = []
    for f, r, over in rows:
        rec = dict(BASE, **over)
        data.append((f, r, *[rec[c] for c in EXPECTED_COLUMNS]))
    schema = "source_file string, source_row long, " + ", ".join(f"{c} string" for c in EXPECTED_COLUMNS)
    return spark.createDataFrame(data, schema)


def fresh(spark, label):
    return Warehouse(spark, run_folder(spark, label))


def test_rerun_adds_nothing_and_identical_rows_stay(spark):
    wh = fresh(spark, "rerun")
    rows = rows_frame(spark, [("acidentes_2022.csv", 1, {}), ("acidentes_2022.csv", 2, {}),
                              ("acidentes_2022.csv", 3, {"data_inversa": "2022-02-30"}),
                              ("acidentes_2022.csv", 4, {"km": "12345678,9"})])
    first = store_silver(wh, rows)
    assert (first.stored, first.no_date, first.overflow) == (2, 1, 1)
    second = store_silver(wh, rows)
    assert (second.stored, second.no_date, second.overflow) == (0, 0, 0)
    assert wh.read("silver").count() == 2
    assert sorted(r["id"] for r in wh.read("silver").collect()) == [1, 2]
    load_star(wh)
    load_star(wh)
    assert wh.read("fato_acidente").count() == 2
    assert wh.read("dim_localizacao").count() == 1


def test_location_member_keeps_key_and_first_attributes(spark):
    wh = fresh(spark, "location")
    store_silver(wh, rows_frame(spark, [
        ("a.csv", 1, {"br": "NA", "km": "10,1", "latitude": "NA"}),
        ("a.csv", 2, {"br": "NA", "km": "10,100", "latitude": "-20,5"}),
        ("a.csv", 3, {"uf": None}),
    ]))
    load_star(wh)
    store_silver(wh, rows_frame(spark, [("a.csv", 4, {"br": "NA", "km": "10,10"})]))
    load_star(wh)
    dim = wh.read("dim_localizacao").collect()
    assert len(dim) == 1 and dim[0]["br"] is None and dim[0]["latitude"] is None
    keys = {r["source_id"]: r["sk_localizacao"] for r in wh.read("fato_acidente").collect()}
    assert keys == {1: 1, 2: 1, 4: 1}
    rejects = wh.read("rejects").where("error_type = 'no_location'").collect()
    assert [(r["source_file"], r["source_row"]) for r in rejects] == [("a.csv", 3)]


def test_condition_null_and_literal_unknown_are_one_member(spark):
    wh = fresh(spark, "condition")
    store_silver(wh, rows_frame(spark, [("a.csv", 1, {"condicao_metereologica": None}),
                                        ("a.csv", 2, {"condicao_metereologica": "Ignorado"})]))
    load_star(wh)
    assert wh.read("dim_condicao").count() == 1
    assert {r["sk_condicao"] for r in wh.read("fato_acidente").collect()} == {1}


def test_fact_without_cause_is_in_details_and_state_summary_only(spark):
    from roadstar.plans.star import details

    wh = fresh(spark, "nocause")
    store_silver(wh, rows_frame(spark, [("a.csv", 1, {"causa_acidente": "nan", "mortos": "1"}), ("a.csv", 2, {})]))
    load_star(wh)
    assert details(wh).count() == 2
    assert wh.read("mv_resumo_uf_ano").first()["total_acidentes"] == 2
    causes = wh.read("mv_top_causas").collect()
    assert [(r["causa_acidente"], r["total_acidentes"], r["categoria_causa"]) for r in causes] == [("Chuva", 1, None)]


def test_keyset_pages_equal_offset_pages(spark):
    from roadstar.operators import reports

    details = spark.createDataFrame([(k, "PR" if k % 3 else "SP") for k in range(1, 10)], "sk_acidente long, uf string")
    pages, after = [], 0
    while True:
        page = reports.page_keyset(details, after, 2, "pr").collect()
        pages.append([r["sk_acidente"] for r in page])
        if not page or page[0]["next_cursor"] is None:
            break
        after = page[0]["next_cursor"]
    assert pages == [[1, 2], [4, 5], [7, 8], []]
    offsets = [[r["sk_acidente"] for r in reports.page_offset(details, o, 2, "PR").collect()] for o in (0, 2, 4, 6)]
    assert offsets == pages


@pytest.mark.parametrize("call", [
    lambda r, d: r.page_keyset(d, 0, 0), lambda r, d: r.page_keyset(d, 0, 501), lambda r, d: r.page_offset(d, -1, 10),
    lambda r, d: r.page_keyset(d, 0, 10, "S"), lambda r, d: r.top_causes(d, None, 101), lambda r, d: r.page_keyset(d, -1, 10),
])
def test_bad_arguments_raise_before_work(spark, call):
    from roadstar.operators import reports

    details = spark.createDataFrame([(1, "PR")], "sk_acidente long, uf string")
    with pytest.raises(ValueError):
        call(reports, details)


def test_top_causes_ties_break_on_year(spark):
    from roadstar.operators import reports

    summary = spark.createDataFrame(
        [(2023, "Chuva", None, 5, 0), (2022, "Chuva", None, 5, 1)],
        "ano int, causa_acidente string, categoria_causa string, total_acidentes long, total_mortos long",
    )
    got = [(r["position"], r["ano"]) for r in reports.top_causes(summary, None, 10).collect()]
    assert got == [(1, 2022), (2, 2023)]


def test_quality_gate_names_every_failure(spark):
    wh = fresh(spark, "gate")
    fact = spark.createDataFrame(
        [(1, None, -1)], "sk_acidente long, sk_tempo long, mortos int"
    )
    wh.append("fato_acidente", fact.select("*", *[F.lit(None).alias(c) for c in wh.schema("fato_acidente").fieldNames()
                                                  if c not in fact.columns]))
    results = quality_checks(wh).collect()
    assert {(r["check_name"], r["observed"], r["passed"]) for r in results} == {
        ("fact_null_sk_tempo", 1, False), ("silver_rows", 0, False), ("fact_negative_mortos", 1, False)}
    with pytest.raises(QualityGateError) as err:
        enforce_quality(results)
    for name in ("fact_null_sk_tempo=1", "silver_rows=0", "fact_negative_mortos=1"):
        assert name in str(err.value)


def test_integrity_checks_find_orphans_and_repeats(spark):
    from roadstar.operators.quality import foreign_key_violations, unique_key_violations

    wh = fresh(spark, "integrity")
    store_silver(wh, rows_frame(spark, [("a.csv", 1, {}), ("a.csv", 2, {"causa_acidente": "Sono"})]))
    load_star(wh)
    assert all(r["violations"] == 0 for r in foreign_key_violations(wh).collect())
    assert all(r["duplicate_keys"] == 0 and r["null_keys"] == 0 for r in unique_key_violations(wh).collect())
    orphan = wh.read("fato_acidente").limit(1).withColumn("sk_acidente", F.lit(99)).withColumn("sk_causa", F.lit(42))
    wh.append("fato_acidente", orphan)
    wh.append("dim_causa", wh.read("dim_causa").where("sk_causa = 1").withColumn("sk_causa", F.lit(7)))
    fk = {r["key_column"]: r["violations"] for r in foreign_key_violations(wh).collect()}
    assert fk["sk_causa"] == 1
    uk = {(r["table_name"], r["key_columns"]): r["duplicate_keys"] for r in unique_key_violations(wh).collect()}
    assert uk[("dim_causa", "causa_acidente")] == 1
    assert uk[("fato_acidente", "source_id")] == 1


def test_summary_refresh_keeps_old_version_readable(spark):
    wh = fresh(spark, "refresh")
    store_silver(wh, rows_frame(spark, [("a.csv", 1, {})]))
    load_star(wh)
    before = wh.current_version("mv_resumo_uf_ano")
    store_silver(wh, rows_frame(spark, [("a.csv", 2, {"uf": "SP"})]))
    load_star(wh)
    after = wh.current_version("mv_resumo_uf_ano")
    assert after > before
    assert wh.spark.read.parquet(wh.path(f"mv_resumo_uf_ano/v={before}")).count() == 1
    assert wh.read("mv_resumo_uf_ano").count() == 2


def test_plans_stay_in_the_jvm(spark, small_dir):
    """Cleaning, keying and the fact build run no Python code per row."""
    import os

    from roadstar.operators.cleaning import clean_records, distinct_positions
    from roadstar.operators.dimensions import DIMENSIONS
    from roadstar.operators.keys import assign_dense_keys
    from roadstar.operators.star import attach_keys, project_fact
    from roadstar.plans.star import star_warehouse

    rows = distinct_positions(spark.read.parquet(os.path.join(small_dir, "accident_rows.parquet")))
    wh = star_warehouse(spark, small_dir, "plans")
    dims = {s.table: wh.read(s.table) for s in DIMENSIONS}
    frames = [
        clean_records(rows),
        assign_dense_keys(rows.select("source_file", "source_row"), ["source_file", "source_row"], "k"),
        project_fact(attach_keys(wh.read("silver"), dims)),
    ]
    for df in frames:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan
