"""Edge cases of the column functions, on small rows built here."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roadstar.functions import (
    calendar_attributes,
    clean_text,
    coerce_count,
    normalize_name,
    normalize_state,
    null_markers,
    parse_date,
    parse_decimal_comma,
    parse_time,
    round_half_up_ratio,
    split_line,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["out"] for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


def test_null_markers_match_exactly_before_trimming(spark):
    got = one_column(spark, ["NA", " NA ", "Na", "", "nan", None, "x"], null_markers)
    assert got == [None, " NA ", "Na", None, None, None, "x"]


def test_clean_text_strips_and_drops_placeholders(spark):
    got = one_column(spark, ["NA", " nan ", " NA ", "\ta\t", "None", "Chuva", "CHUVA", " São Paulo　"], clean_text)
    assert got == [None, None, "NA", "a", None, "Chuva", "CHUVA", "São Paulo"]


def test_normalize_state(spark):
    got = one_column(spark, [" sp ", "minas", None, "X", "nan", "NA"], normalize_state)
    assert got == ["SP", "MI", None, "X", None, None]


def test_parse_date_layouts_in_order(spark):
    got = one_column(
        spark,
        ["2022-01-02", "03/04/2022", "2022-02-30", "sem data", " 2022-1-2 ", "2022-01-02 10:11:12", "3/4/2022 10:00:00", None],
        parse_date,
    )
    assert got == [date(2022, 1, 2), date(2022, 4, 3), None, None, date(2022, 1, 2), date(2022, 1, 2), None, None]


def test_parse_time(spark):
    got = one_column(spark, ["7:05:00", "07:05", "24:00:00", " 23:59:59 ", "12:60:00", "007:05:00", None], parse_time)
    assert got == ["07:05:00", None, None, "23:59:59", None, None, None]


def test_coerce_counts(spark):
    got = one_column(spark, ["2.7", "-2.7", "1e2", "1,5", "1d", None, "x", "NA", " 3 ", "99999999999"],
                     lambda c: coerce_count(c)["value"])
    assert got == [2, -2, 100, 0, 0, 0, 0, 0, 3, None]
    flags = one_column(spark, ["99999999999", "2147483647", "-2147483648.9", "1e400"], lambda c: coerce_count(c)["overflow"])
    assert flags == [True, False, False, True]


def test_parse_decimal_comma(spark):
    got = one_column(spark, ["12,3455", "1.234,5", "NA", " 101,5 ", "-0,0005"], lambda c: parse_decimal_comma(c, 10, 3)["value"])
    assert got == [Decimal("12.346"), None, None, Decimal("101.500"), Decimal("-0.001")]
    over = one_column(spark, ["12345678,9", "9999999,9994", "9999999,9995"], lambda c: parse_decimal_comma(c, 10, 3)["overflow"])
    assert over == [True, False, True]


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(date(2022, 1, 1),)], "d date")
    row = df.select(*calendar_attributes("d")).first()
    assert tuple(row) == (2022, 1, 1, "January", 52, 1, 5, "Saturday", True)


def test_round_half_up_ratio(spark):
    df = spark.createDataFrame([(1, 32), (3, 20000), (0, 5), (-1, 32), (1, 3)], "n long, d long")
    got = [r[0] for r in df.select(round_half_up_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("0.0313"), Decimal("0.0002"), Decimal("0.0000"), Decimal("-0.0313"), Decimal("0.3333")]


def test_split_line_quotes_and_empty_fields(spark):
    got = one_column(spark, ['a;"x;y";;"q""r";', "São;b", ""], split_line)
    assert got == [["a", "x;y", "", 'q"r', ""], ["São", "b"], [""]]


def test_normalize_name(spark):
    got = one_column(spark, [" Causa Acidente ", "DATA_INVERSA", "uop"], normalize_name)
    assert got == ["causa_acidente", "data_inversa", "uop"]


@pytest.mark.parametrize("parts", [1, 7])
def test_dense_keys_do_not_depend_on_partitioning(spark, parts):
    from roadstar.operators.keys import assign_dense_keys

    rows = [("b.csv", r) for r in range(5, 50, 3)] + [("a.csv", r) for r in range(100, 0, -7)]
    df = spark.createDataFrame(rows, "source_file string, source_row long").repartition(parts)
    keyed = assign_dense_keys(df, ["source_file", "source_row"], "k", 10, bucket_bits=2)
    got = [(r["source_file"], r["source_row"], r["k"]) for r in keyed.orderBy("k").collect()]
    expected = sorted(rows)
    assert [(f, s) for f, s, _ in got] == expected
    assert [k for _, _, k in got] == list(range(11, 11 + len(rows)))


def test_dense_keys_restart_per_partition_column(spark):
    from roadstar.operators.keys import assign_dense_keys

    rows = [("a", r) for r in (9, 3, 5)] + [("b", r) for r in (100, 1)]
    df = spark.createDataFrame(rows, "f string, r long")
    got = {(x["f"], x["r"]): x["k"] for x in assign_dense_keys(df, ["f", "r"], "k", partition_cols=["f"], bucket_bits=1).collect()}
    assert got == {("a", 3): 1, ("a", 5): 2, ("a", 9): 3, ("b", 1): 1, ("b", 100): 2}
