"""Files whose quoted fields hold line breaks, on made-up contents."""

import csv
import io
import json
import random

import pytest

from roadstar.functions import split_line
from roadstar.plans.sources import land_exports
from roadstar.session import run_folder
from roadstar.sources.files import export_records
from roadstar.sources.records import join_quoted_lines
from roadstar.warehouse import Warehouse


def random_content(draw, end):
    """Records of fields that are hard to tell apart, quoted where they must be."""
    out = io.StringIO()
    writer = csv.writer(out, delimiter=";", lineterminator=end)
    for _ in range(draw.randrange(1, 40)):
        writer.writerow(["x"] + ["".join(draw.choices(["a", '"', ";", end, "é", '""', " "], k=draw.randrange(6))) for _ in range(draw.randrange(5))])
        out.write(end * draw.randrange(2))
    return out.getvalue()


@pytest.mark.parametrize("piece_bits", [0, 1, 3, 16])
def test_records_do_not_depend_on_where_a_file_is_cut(spark, piece_bits):
    draw = random.Random(7)
    texts = {f"f{i}": random_content(draw, "\r\n" if i % 2 else "\n") for i in range(25)}
    lines = [(f, n, x) for f, t in texts.items() for n, x in enumerate(t.split("\n"), 1)]
    records = join_quoted_lines(spark.createDataFrame(lines, "source_file string, line_no int, line string").repartition(5), piece_bits)
    got = {}
    for r in records.select("source_file", "record_no", "line_no", split_line("line").alias("fields")).collect():
        got.setdefault(r["source_file"], {})[r["record_no"]] = r["fields"]
    for name, text in texts.items():
        want = [row for row in csv.reader(io.StringIO(text, newline=""), delimiter=";") if row]
        assert got[name] == dict(enumerate(want, 1))


def test_exports_land_once_with_distinct_names(spark):
    content = ('uf;;uf;obs;obs;obs.1;"a;b"\r\nPR;1;2;"two\r\nlines";x;y;z\r\n\r\n  \r\nSP;NA;"";\r\n1;2;3;4;5;6;7;8\r\nMG;"say ""hi"""').encode("latin-1")
    rows = [(1, "one.csv", 2020, content), (2, "two.csv", 2021, b"uf;km\n"), (3, "none.csv", 2021, b"")]
    exports = spark.createDataFrame(rows, "export_id long, source_file string, ano int, content binary")
    wh = Warehouse(spark, run_folder(spark, "exports"))
    assert land_exports(wh, exports) == 3
    assert land_exports(wh, exports) == 0
    docs = {(r["source_file"], r["source_row"]): json.loads(r["raw_data"]) for r in wh.read("bronze").collect()}
    lineage = {"_source_year": "2020", "_source_file": "one.csv"}
    names = ["uf", "Unnamed: 1", "uf.1", "obs", "obs.2", "obs.1", "a;b"]
    assert docs == {("one.csv", i): dict(zip(names, values)) | lineage for i, values in (
        (1, ["PR", "1", "2", "two\r\nlines", "x", "y", "z"]), (2, ["SP"] + [None] * 6), (4, ["MG", 'say "hi"'] + [None] * 5))}
    bad = wh.read("rejects").collect()
    assert [(r["error_type"], r["source_file"], r["source_row"]) for r in bad] == [("bad_line", "one.csv", 3)]


def test_exported_files_match_a_plain_reader(spark, odd_dir):
    exports = spark.read.parquet(f"{odd_dir}/file_exports.parquet")
    got = {}
    for r in export_records(exports).select("source_file", "record_no", split_line("line").alias("fields")).collect():
        got.setdefault(r["source_file"], {})[r["record_no"]] = r["fields"]
    for row in exports.collect():
        text = bytes(row["content"]).decode("latin-1")
        want = [x for x in csv.reader(io.StringIO(text, newline=""), delimiter=";") if x and x != [""]]
        assert got.get(row["source_file"], {}) == dict(enumerate(want, 1))
