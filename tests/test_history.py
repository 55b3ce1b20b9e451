"""Versions of accidents over time, on made-up deliveries."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from roadstar.plans.history import accident_versions, record_versions, silver_as_of
from test_runs import fresh, rows_frame

FILE = "acidentes_2022.csv"


def day(n):
    return datetime(2024, 1, n, tzinfo=timezone.utc)


def delivery(spark, n, rows):
    return rows_frame(spark, [(FILE, *r) for r in rows]).withColumn("since", F.lit(day(n)))


def test_versions_hold_until_something_changes(spark):
    wh = fresh(spark, "history")
    landed = delivery(spark, 2, [(1, {"km": None}), (2, {}), (3, {}), (4, {"data_inversa": "x"}), (5, {}), (1, {"km": None})])
    corrections = delivery(spark, 3, [(1, {"km": None}), (2, {"mortos": "1"}), (3, {"data_inversa": "x"}), (4, {})]).unionByName(
        delivery(spark, 4, [(1, {"km": "7"}), (2, {"mortos": " 1 "}), (3, {}), (6, {})])).unionByName(
        delivery(spark, 2, [(5, {"mortos": "3"})]))
    assert record_versions(wh, landed, "since", corrected=False) == 5
    before = silver_as_of(wh, day(5)).count()
    assert before == 4
    assert record_versions(wh, corrections, "since", corrected=True) == 9
    start = F.dayofmonth(F.to_utc_timestamp("valid_from", F.current_timezone()))
    end = F.dayofmonth(F.to_utc_timestamp("valid_to", F.current_timezone()))
    history = accident_versions(wh).select("source_row", start, end, "mortos", F.col("km").cast("int"))
    found = sorted((tuple(r)[:4] for r in history.collect()), key=str)
    assert found == sorted([
        (1, 2, 4, 0), (1, 4, None, 0),  # the correction of day 3 changed nothing
        (2, 2, 3, 0), (2, 3, None, 1),
        (3, 2, 3, 0), (3, 4, None, 0),  # without a valid row on day 3
        (4, 3, None, 0), (5, 2, None, 3), (6, 4, None, 0)], key=str)
    assert {r["source_row"] for r in silver_as_of(wh, day(3)).collect()} == {1, 2, 4, 5}

    assert record_versions(wh, landed, "since", corrected=False) == record_versions(wh, corrections, "since", corrected=True) == 0
    assert accident_versions(wh).count() == 9
