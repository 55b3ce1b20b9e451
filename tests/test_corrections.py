"""Corrected deliveries, replayed rejects and restored tables, on made-up accidents."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from roadstar.model import EXPECTED_COLUMNS
from roadstar.plans import stages
from roadstar.plans.corrections import apply_corrections, replay
from roadstar.plans.stages import finish_snapshots, load_star, read_snapshots, refresh_summaries, restore_silver, store_silver, transform_run
from roadstar.session import run_folder
from roadstar.warehouse import Warehouse
from test_runs import fresh, rows_frame

OLD, NEW = "acidentes_2021.csv", "acidentes_2022.csv"


def delivery(spark, day, rows):
    return rows_frame(spark, rows).withColumn("delivered_at", F.lit(datetime(2024, 1, day, tzinfo=timezone.utc)))


def test_a_correction_that_stops_halfway_changes_nothing(spark, monkeypatch):
    wh = fresh(spark, "stopped-correction")
    store_silver(wh, rows_frame(spark, [(NEW, 1, {}), (NEW, 2, {})]))
    load_star(wh)
    corrected = delivery(spark, 1, [(NEW, 1, {"mortos": "3"}), (NEW, 3, {})])
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(Warehouse, "publish_revision", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        apply_corrections(wh, corrected)
    assert [r["mortos"] for r in wh.read("silver").orderBy("id").collect()] == [0, 0]
    assert wh.read("fato_acidente").count() == 2
    assert apply_corrections(wh, corrected) == 2
    assert [(r["sk_acidente"], r["mortos"]) for r in wh.read("fato_acidente").orderBy("sk_acidente").collect()] == [(1, 3), (2, 0), (3, 0)]


def test_merged_summaries_equal_a_full_count(spark):
    wh = fresh(spark, "merged")
    for i, over in enumerate(({"mortos": "1"}, {"uf": "SP"}, {"mortos": "2", "causa_acidente": "Sono"}, {"causa_acidente": None})):
        store_silver(wh, rows_frame(spark, [(NEW, i, over)]))
        load_star(wh)
    merged = {t: sorted(map(str, wh.read(t).collect())) for t in ("mv_resumo_uf_ano", "mv_top_causas")}
    refresh_summaries(wh, whole=True)
    assert merged == {t: sorted(map(str, wh.read(t).collect())) for t in merged}
    assert wh.summary_covers("mv_top_causas") == 4


def test_silver_is_restored_even_if_a_run_stopped_before_its_snapshot(spark, monkeypatch):
    wh = fresh(spark, "snapshots")
    transform_run(wh, rows_frame(spark, [(NEW, 1, {}), (NEW, 2, {})]), "a")
    real, calls = stages.finish_snapshots, []

    def stop_after_storing(w):
        calls.append(w)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        real(w)

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(stages, "finish_snapshots", stop_after_storing)
        transform_run(wh, rows_frame(spark, [(NEW, 3, {"uf": "SP"})]), "b")
    transform_run(wh, rows_frame(spark, [(NEW, 1, {})]), "nothing new")
    transform_run(wh, rows_frame(spark, [(NEW, 4, {"uf": "SC"}), (OLD, 1, {"uf": "SC"})]), "c")
    finish_snapshots(wh)
    runs = sorted((r["run_id"], r["uf"]) for r in read_snapshots(wh).collect())
    assert runs == [("a", "PR"), ("a", "PR"), ("b", "SP"), ("c", "SC"), ("c", "SC")]
    restored = Warehouse(spark, run_folder(spark, "restored"))
    assert restore_silver(wh, restored) == 5
    want, got = (w.read("silver").select("id", *EXPECTED_COLUMNS) for w in (wh, restored))
    assert [(r["id"], r["uf"]) for r in got.orderBy("id").collect()] == [(1, "PR"), (2, "PR"), (3, "SP"), (4, "SC"), (5, "SC")]
    assert want.exceptAll(got).count() == 0


def test_rejects_are_replayed_once(spark):
    wh = fresh(spark, "replay")
    store_silver(wh, rows_frame(spark, [(NEW, 1, {})]))
    good = rows_frame(spark, [(NEW, 0, {"uf": "SC"})]).first()
    text = lambda **over: ";".join({**good.asDict(), **over}[c] for c in EXPECTED_COLUMNS)
    at = lambda day: datetime(2024, 1, day, tzinfo=timezone.utc)
    rows = [(NEW, 1, text(), at(1)), (NEW, 2, text(), at(1)), (NEW, 2, "broken", at(2)), (NEW, 3, "broken", at(1)), (NEW, 3, text(), at(2)),
            (NEW, 3, text(uf="SP"), at(2)), (NEW, 4, None, at(1)), (NEW, 5, text(data_inversa="x", km="12345678"), at(1)),
            (NEW, 6, text(km="12345678"), at(1)), (NEW, None, text(), at(1)), (OLD, 1, text() + ";", at(1))]
    rejects = spark.createDataFrame(rows, "source_file string, source_row long, payload string, rejected_at timestamp")
    want = {(NEW, 1): "present", (NEW, 2): "unreadable", (NEW, 3): "restored", (NEW, 4): "unreadable", (NEW, 5): "no_date",
            (NEW, 6): "overflow", (OLD, 1): "unreadable"}
    assert {(r[0], r[1]): r[2] for r in replay(wh, rejects).collect()} == want
    assert [(r["id"], r["source_row"], r["uf"]) for r in wh.read("silver").orderBy("id").collect()] == [(1, 1, "PR"), (2, 3, "SC")]
    assert {(r[0], r[1]): r[2] for r in replay(wh, rejects).collect()} == want | {(NEW, 3): "present"}
    assert wh.read("silver").count() == 2
