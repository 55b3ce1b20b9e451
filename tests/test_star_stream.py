"""The star kept up to date while messages arrive."""

from pyspark.sql import functions as F

import pytest

from roadstar.plans.inputs import read_input
from roadstar.plans.stages import load_star
from roadstar.plans.streams import stream_messages_to_star, summary_entries
from roadstar.streaming import silver_stream
from test_runs import fresh


def test_parts_of_the_queue_give_the_summaries_of_one_load(spark, odd_dir):
    wh = fresh(spark, "one-load")
    silver_stream.handle_messages(wh, read_input(spark, odd_dir, "queue_messages"))
    load_star(wh)
    expected = sorted(map(tuple, summary_entries(wh).collect()))
    assert {e[0] for e in expected} == {"uf", "causa"}
    assert sorted(map(tuple, stream_messages_to_star(spark, odd_dir).collect())) == expected


def test_a_stop_before_the_load_loses_nothing(spark, odd_dir, monkeypatch):
    wh = fresh(spark, "stopped-star")
    messages = read_input(spark, odd_dir, "queue_messages")
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        def stop(*_):
            raise RuntimeError("stopped for the test")

        m.setattr(silver_stream, "load_star", stop)
        silver_stream.load_messages(wh, messages)
    assert wh.read("silver").count() > 0 == wh.read("fato_acidente").count()
    silver_stream.load_messages(wh, messages)
    silver_stream.load_messages(wh, messages)
    assert wh.read("fato_acidente").count() == wh.read("silver").where(F.col("uf").isNotNull()).count()
    assert [r["ok"] for r in wh.read("run_log").where("stage = 'load'").orderBy("finished_at").collect()] == [False, True, True]
