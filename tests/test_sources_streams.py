"""Yearly-file lines, the message queue and the stream, on rows built here.

The file lines and message bodies below are made up for the tests.
"""

from datetime import datetime, timedelta, timezone

import pytest

from roadstar.functions import parse_date
from roadstar.plans.sources import NoInputError, land_lines, resolve_and_record
from roadstar.session import run_folder
from roadstar.sources import messages as msg
from roadstar.sources import yearly_files as yf
from roadstar.warehouse import Warehouse

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def catalogue(spark, rows):
    return spark.createDataFrame(
        [(f, y, h, "ISO-8859-1" if h else None, T0 if h else None) for f, y, h in rows],
        "source_file string, ano int, header string, encoding string, delivered_at timestamp",
    )


def lines(spark, rows):
    return spark.createDataFrame([(f, n, t.encode("latin-1")) for f, n, t in rows],
                                 "source_file string, line_no long, line binary")


def test_scan_splits_latin1_quoted_short_long_and_blank_lines(spark):
    files = catalogue(spark, [("acidentes_2022.csv", 2022, "a; B b ;c")])
    text = lines(spark, [
        ("acidentes_2022.csv", 2, 'São;"x;y";"q""r"'),
        ("acidentes_2022.csv", 3, "1;2"),
        ("acidentes_2022.csv", 4, "1;2;3;4"),
        ("acidentes_2022.csv", 5, ""),
        ("acidentes_2022.csv", 6, ";NA;"),
    ])
    rows = {r["source_row"]: r["fields"] for r in yf.scan_csv(text, files).collect()}
    assert rows == {
        2: {"a": "São", " B b ": "x;y", "c": 'q"r'},
        3: {"a": "1", " B b ": "2", "c": None},
        6: {"a": None, " B b ": "NA", "c": None},
    }
    bad = yf.skip_bad_lines(text, files).collect()
    assert [(r["source_row"], r["n_fields"], r["n_header"]) for r in bad] == [(4, 4, 3)]


def test_conform_binds_columns_by_name(spark):
    files = catalogue(spark, [
        ("acidentes_2021.csv", 2021, "uf;br;extra"),
        ("acidentes_2022.csv", 2022, " BR ;UF"),
    ])
    text = lines(spark, [("acidentes_2021.csv", 2, "PR;277;x"), ("acidentes_2022.csv", 2, "116;SP")])
    got = {r["source_file"]: (r["uf"], r["br"], r["uop"]) for r in yf.conform_lines(text, files).collect()}
    assert got == {"acidentes_2021.csv": ("PR", "277", None), "acidentes_2022.csv": ("SP", "116", None)}


def test_missing_years_are_recorded_and_no_input_fails(spark):
    files = catalogue(spark, [("acidentes_2022.csv", 2022, "uf"), ("acidentes_2016.csv", 2016, None),
                              ("acidentes_2025.csv", 2025, "uf")])
    text = lines(spark, [("acidentes_2022.csv", 2, "PR")])
    wh = Warehouse(spark, run_folder(spark, "years"))
    rows = resolve_and_record(wh, text, files, [2016, 2022, 2025, 2030])
    assert [(r["ano"], r["status"], r["data_lines"]) for r in rows] == [
        (2016, "missing", 0), (2022, "read", 1), (2025, "empty", 0), (2030, "missing", 0)]
    assert wh.read("rejects").where("error_type = 'missing_file'").count() == 3
    with pytest.raises(NoInputError):
        resolve_and_record(wh, text, files, [2016, 2030])


def test_landing_twice_adds_nothing(spark):
    files = catalogue(spark, [("acidentes_2022.csv", 2022, "uf;km")])
    text = lines(spark, [("acidentes_2022.csv", 2, "PR;1,5"), ("acidentes_2022.csv", 3, "PR;1,5"),
                         ("acidentes_2022.csv", 4, "PR;NA;x")])
    wh = Warehouse(spark, run_folder(spark, "land"))
    assert land_lines(wh, text, files) == 2
    assert land_lines(wh, text, files) == 0
    docs = [r["raw_data"] for r in wh.read("bronze").orderBy("source_row").collect()]
    assert docs[0] == '{"uf":"PR","km":"1,5","_source_year":"2022","_source_file":"acidentes_2022.csv"}'
    assert wh.read("rejects").where("error_type = 'bad_line'").count() == 1


def message_frame(spark, rows):
    return spark.createDataFrame(
        [(mid, "acidentes_2022.csv", mid, T0 + timedelta(minutes=m), d, b) for mid, m, d, b in rows],
        "message_id long, source_file string, batch_no int, published_at timestamp, delivery int, body string",
    )


def record(row, **over):
    base = {"data_inversa": "2022-01-01", "uf": "PR", "km": "1,5", "_source_file": "acidentes_2022.csv"}
    base.update(over)
    fields = ", ".join(f'"{k}": "{v}"' for k, v in base.items())
    return "{" + fields + f', "source_row": {row}' + "}"


def test_bad_bodies_are_recognised(spark):
    bodies = ["[]", "[" + record(1) + "]", "", "null", "{}", "[1]", "[" + record(2), "not json", "[null]"]
    df = message_frame(spark, [(i, i, 1, b) for i, b in enumerate(bodies)])
    got = [r["good"] for r in msg.parse_bodies(df).orderBy("message_id").collect()]
    assert got == [True, True, False, False, False, False, False, False, False]


def test_white_space_around_a_body_and_nested_records_are_kept(spark):
    from roadstar.streaming.silver_stream import handle_messages

    nested = ['{"a": {"b": 1}}', '{ "a": [{"b": "}"}, {}], "uf":"x" }']
    deep = '{"a":' * 9 + "1" + "}" * 9
    rows = [(1, 1, 1, f"\t[{record(1)}]\r\n"), (2, 2, 1, "\n [" + " , ".join(nested) + "]\t"), (3, 3, 1, f"[{record(2)}][]"),
            (4, 4, 1, f"[{record(3)}] ]"), (5, 5, 1, f"[{deep}]"), (6, 6, 1, "\u00a0[]")]
    wh = Warehouse(spark, run_folder(spark, "bodies"))
    handle_messages(wh, message_frame(spark, rows))
    assert [r["source_row"] for r in wh.read("silver").collect()] == [1]
    got = sorted((r["message_id"], r["error_type"], r["payload"]) for r in wh.read("rejects").collect())
    assert got == sorted([(2, "no_position", x) for x in nested] + [(5, "no_position", deep)] + [(m, "bad_message", rows[m - 1][3]) for m in (3, 4, 6)])


def test_bounded_drain_then_second_run(spark):
    from roadstar.plans.streams import drain

    rows = [(1, 1, 1, "[" + record(1) + "]"), (2, 2, 1, "oops"), (3, 3, 1, "[" + record(2) + "]"),
            (4, 4, 1, "[" + record(3) + "]")]
    messages = message_frame(spark, rows)
    wh = Warehouse(spark, run_folder(spark, "drain"))
    drain(wh, messages, 2)
    status = {r["message_id"]: r["status"] for r in wh.read("message_log").collect()}
    assert status == {1: "processed", 2: "failed", 3: "processed"}
    drain(wh, messages, 2)
    status = {r["message_id"]: r["status"] for r in wh.read("message_log").collect()}
    assert status == {1: "processed", 2: "failed", 3: "processed", 4: "processed"}
    assert wh.read("silver").count() == 3


def test_stream_restart_and_replay_add_nothing(spark):
    from roadstar.streaming.silver_stream import handle_messages, publish, stream_to_silver

    rows = [(1, 1, 1, "[" + record(1) + ", " + record(2, data_inversa="sem data") + "]"),
            (2, 2, 1, "[" + record(2, uf="SP") + "]"),
            (1, 30, 2, "[" + record(1) + ", " + record(2, data_inversa="sem data") + "]"),
            (3, 40, 1, "[" + record(1, uf="SC") + ", " + record(3) + "]"),
            (4, 50, 1, "truncated [")]
    messages = message_frame(spark, rows)
    wh = Warehouse(spark, run_folder(spark, "stream"))
    queue = wh.path("queue")
    publish(messages.where("message_id <= 2"), queue)
    stream_to_silver(spark, wh, queue, wh.path("_cp"))
    publish(messages.where("message_id > 2"), queue)
    stream_to_silver(spark, wh, queue, wh.path("_cp"))
    handle_messages(wh, messages)  # a replay of everything adds nothing
    # Position 2 first arrives undated, and the earliest record wins.
    silver = {(r["source_row"], r["uf"]) for r in wh.read("silver").collect()}
    assert silver == {(1, "PR"), (3, "PR")}
    assert wh.read("silver").count() == 2
    reasons = sorted(r["error_type"] for r in wh.read("rejects").collect())
    assert reasons == ["bad_message", "no_date"]


def test_every_failure_is_set_aside_with_its_own_text(spark):
    from roadstar.streaming.silver_stream import handle_messages

    undated = record(5, data_inversa="sem data")
    placeless = '{"data_inversa": "2022-01-01", "uf": "PR", "mortos": 1}'
    rows = [(1, 9, 1, f"[{record(1)}, {undated}, {placeless}, {placeless}]"), (2, 1, 1, "null"), (3, 2, 1, "null"),
            (4, 3, 1, "[" + record(7) + "]")]
    wh = Warehouse(spark, run_folder(spark, "failures"))
    messages = message_frame(spark, rows)
    handle_messages(wh, messages.where("message_id < 3"))
    handle_messages(wh, messages)
    got = sorted((r["message_id"], r["error_type"], r["payload"]) for r in wh.read("rejects").collect())
    assert got == [(1, "no_date", undated), (1, "no_position", placeless), (1, "no_position", placeless),
                   (2, "bad_message", "null"), (3, "bad_message", "null")]
    assert sorted(r["source_row"] for r in wh.read("silver").collect()) == [1, 7]


def test_ids_follow_publication_not_file_position(spark):
    from roadstar.streaming.silver_stream import handle_messages

    rows = [(1, 3, 1, f"[{record(1)}, {record(2)}]"), (2, 1, 1, f"[{record(9)}, {record(8)}]"), (3, 2, 1, f"[{record(5)}]")]
    wh = Warehouse(spark, run_folder(spark, "arrival"))
    handle_messages(wh, message_frame(spark, rows))
    got = [(r["id"], r["source_row"]) for r in wh.read("silver").orderBy("id").collect()]
    assert got == [(1, 9), (2, 8), (3, 5), (4, 1), (5, 2)]


def test_repeated_header_names_are_numbered(spark):
    files = catalogue(spark, [("acidentes_2022.csv", 2022, "uf;a;a;a.1;;")])
    text = lines(spark, [("acidentes_2022.csv", 2, "PR;1;2;3;4;5")])
    assert yf.scan_csv(text, files).first()["fields"] == {"uf": "PR", "a": "1", "a.2": "2", "a.1": "3", "": "4", ".1": "5"}


def test_files_on_disk_keep_bytes_and_line_numbers(spark, tmp_path):
    from roadstar.sources.files import read_lines, split_header

    body = ["id;uf;municipio", "1;PR;São José", "", '2;" sp ";"A;B"', "3;MG;Açaí"] * 3
    for year in (2021, 2022):
        (tmp_path / f"acidentes_{year}.csv").write_bytes("\n".join(body).encode("latin-1") + b"\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40")  # many splits per file
    try:
        got = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in got:
        by_file.setdefault(r["source_file"], {})[r["line_no"]] = bytes(r["line"]).decode("latin-1")
    for year in (2021, 2022):
        assert by_file[f"acidentes_{year}.csv"] == {i + 1: t for i, t in enumerate(body)}
    data, catalogue = split_header(read_lines(spark, str(tmp_path)), years=[2020, 2021, 2022])
    heads = {r["source_file"]: r["header"] for r in catalogue.collect()}
    assert heads == {"acidentes_2020.csv": None, "acidentes_2021.csv": "id;uf;municipio",
                     "acidentes_2022.csv": "id;uf;municipio"}
    assert data.count() == 2 * (len(body) - 1)


def test_head_per_file_limits_each_file(spark):
    files = catalogue(spark, [("acidentes_2021.csv", 2021, "uf"), ("acidentes_2022.csv", 2022, "uf")])
    text = lines(spark, [(f, n, "PR") for f in ("acidentes_2021.csv", "acidentes_2022.csv") for n in range(2, 7)])
    wh = Warehouse(spark, run_folder(spark, "head"))
    assert land_lines(wh, text, files, max_records=2) == 4
    got = sorted((r["source_file"], r["source_row"]) for r in wh.read("bronze").collect())
    assert got == [("acidentes_2021.csv", 2), ("acidentes_2021.csv", 3), ("acidentes_2022.csv", 2), ("acidentes_2022.csv", 3)]


def test_daily_load_from_files_twice(spark, tmp_path):
    from roadstar.plans.daily import run_daily_from_files

    header = "data_inversa;uf;br;km;municipio;causa_acidente;mortos;veiculos"
    rows = ["2022-03-01;PR;277;101,5;SERRA;Chuva;1;2", "03/04/2022; sp ;116;12,3;SÃO PAULO;Sono;0;1",
            "sem data;MG;040;1;BH;x;0;1", "2022-05-06;;101;1;X;y;0;1", "2022-05-07;RS;101;1;X;y;0;1;extra"]
    (tmp_path / "acidentes_2022.csv").write_bytes(("\n".join([header] + rows) + "\n").encode("latin-1"))
    wh = Warehouse(spark, run_folder(spark, "daily-files"))
    first = run_daily_from_files(wh, str(tmp_path), years=[2021, 2022])
    second = run_daily_from_files(wh, str(tmp_path), years=[2021, 2022])
    log = {(r["run_id"], r["stage"]): (r["rows"], r["ok"]) for r in wh.read("run_log").collect()}
    assert log[(first, "ingestion")] == (4, True)
    assert log[(first, "transform")] == (3, True)
    assert log[(first, "load")] == (2, True)
    assert log[(first, "quality")] == (0, True)
    assert [log[(second, s)][0] for s in ("ingestion", "transform", "load")] == [0, 0, 0]
    (tmp_path / "acidentes_2023.csv").write_bytes(f"{header}\n2023-01-02;SC;101;1;X;y;0;1\n".encode("latin-1"))
    third = run_daily_from_files(wh, str(tmp_path), years=[2023])
    snapshots = spark.read.parquet(wh.path("snapshots"))
    assert {(r["run"], r["uf"]) for r in snapshots.select("run", "uf").collect()} == {
        (first, "PR"), (first, "SP"), (first, None), (third, "SC")}
    reasons = sorted((r["stage"], r["error_type"]) for r in wh.read("rejects").collect())
    assert reasons == [("ingestion", "bad_line"), ("ingestion", "missing_file"), ("load", "no_location"),
                       ("transform", "no_date")]


def test_split_matches_python_csv_on_landed_lines(spark, mid_dir):
    import csv
    import os

    import pyarrow.parquet as pq

    lines_t = pq.read_table(os.path.join(mid_dir, "csv_lines.parquet")).to_pylist()
    files_t = pq.read_table(os.path.join(mid_dir, "source_files.parquet")).to_pylist()
    headers = {f["source_file"]: f["header"].split(";") for f in files_t if f["header"] is not None}
    expected_ok, expected_bad = {}, set()
    for rec in lines_t:
        text = rec["line"].decode("latin-1")
        if rec["source_file"] not in headers or text.strip() == "":
            continue
        fields = next(csv.reader([text], delimiter=";", quotechar='"', doublequote=True))
        names = headers[rec["source_file"]]
        key = (rec["source_file"], rec["line_no"])
        if len(fields) > len(names):
            expected_bad.add(key)
        else:
            padded = fields + [None] * (len(names) - len(fields))
            expected_ok[key] = {n: (v if v != "" else None) for n, v in zip(names, padded)}
    lines = spark.read.parquet(os.path.join(mid_dir, "csv_lines.parquet"))
    files = spark.read.parquet(os.path.join(mid_dir, "source_files.parquet"))
    got_ok = {(r["source_file"], r["source_row"]): r["fields"] for r in yf.scan_csv(lines, files).collect()}
    got_bad = {(r["source_file"], r["source_row"]) for r in yf.skip_bad_lines(lines, files).collect()}
    assert got_bad == expected_bad
    assert got_ok == expected_ok


def test_stream_keeps_the_earliest_record_of_each_position(spark, mid_dir):
    import json
    import os

    import pyarrow.parquet as pq

    from roadstar.plans.streams import stream_messages_to_silver

    rows = pq.read_table(os.path.join(mid_dir, "queue_messages.parquet")).to_pylist()
    first = {}
    for m in sorted(rows, key=lambda m: (m["published_at"], m["delivery"])):
        first.setdefault(m["message_id"], m)
    best = {}
    for m in sorted(first.values(), key=lambda m: (m["published_at"], m["message_id"])):
        try:
            body = json.loads(m["body"])
        except ValueError:
            continue
        if not isinstance(body, list) or not all(isinstance(r, dict) for r in body):
            continue
        for r in body:
            best.setdefault((r["_source_file"], int(r["source_row"])), r)
    silver = stream_messages_to_silver(spark, mid_dir)
    got = {(r["source_file"], r["source_row"]): r for r in silver.collect()}
    assert set(got) <= set(best)
    undated = sum(1 for r in silver.sparkSession.createDataFrame(
        [(next((v for k, v in rec.items() if k.strip().lower() == "data_inversa"), None),) for rec in best.values()],
        "data_inversa string").select(parse_date("data_inversa").alias("d")).collect() if r["d"] is None)
    assert len(best) - undated - len(got) <= len(best) // 100  # the rest overflows a type
    assert got
    for key, r in got.items():
        rec = {k.lower().strip().replace(" ", "_"): v for k, v in best[key].items()}
        assert (rec.get("municipio") or "").strip() == (r["municipio"] or "")
    assert len(got) == len(set(got))


def test_packed_batches_unpack_to_the_landed_rows(spark, small_dir):
    import json
    import os

    from roadstar.model import RAW_VALUE_COLUMNS
    from roadstar.operators.cleaning import distinct_positions

    rows = distinct_positions(spark.read.parquet(os.path.join(small_dir, "accident_rows.parquet")))
    batches = msg.pack(rows).collect()
    seen = {}
    for b in batches:
        records = json.loads(b["body"])
        assert len(records) == b["n_records"] <= 500
        assert [r["source_row"] for r in records] == sorted(r["source_row"] for r in records)
        assert records[0]["source_row"] == b["first_source_row"] and records[-1]["source_row"] == b["last_source_row"]
        for r in records:
            seen[(r["_source_file"], r["source_row"])] = tuple(r[c] for c in RAW_VALUE_COLUMNS)
    expected = {(r["source_file"], r["source_row"]): tuple(r[c] for c in RAW_VALUE_COLUMNS) for r in rows.collect()}
    assert seen == expected
    per_file = {}
    for b in batches:
        per_file.setdefault(b["source_file"], []).append((b["batch_no"], b["n_records"]))
    for parts in per_file.values():
        parts.sort()
        assert [n for n, _ in parts] == list(range(1, len(parts) + 1))
        assert all(k == 500 for _, k in parts[:-1])


def test_bronze_documents_round_trip(spark, small_dir):
    import json
    import os

    from roadstar.model import RAW_VALUE_COLUMNS
    from roadstar.plans.sources import land_rows

    wh = Warehouse(spark, run_folder(spark, "bronze-trip"))
    landed = spark.read.parquet(os.path.join(small_dir, "accident_rows.parquet"))
    n = land_rows(wh, landed)
    assert land_rows(wh, landed) == 0
    bronze = wh.read("bronze").collect()
    assert n == len(bronze) == len({(r["source_file"], r["source_row"]) for r in bronze})
    assert sorted(r["id"] for r in bronze) == list(range(1, n + 1))
    expected = {(r["source_file"], r["source_row"]): {c: r[c] for c in RAW_VALUE_COLUMNS} for r in landed.collect()}
    for r in bronze:
        assert json.loads(r["raw_data"]) == expected[(r["source_file"], r["source_row"])]


def test_layer_views_answer_sql(spark):
    from roadstar.plans.stages import load_star, store_silver

    wh = Warehouse(spark, run_folder(spark, "views"))
    rows = spark.createDataFrame(
        [("acidentes_2022.csv", 1, "2022-01-01", "PR", "1")],
        "source_file string, source_row long, data_inversa string, uf string, mortos string",
    )
    store_silver(wh, rows)
    load_star(wh)
    names = wh.register_views(prefix="t_")
    assert "t_fato_acidente" in names and "t_mv_resumo_uf_ano" in names
    got = spark.sql("SELECT ano, uf, total_mortos FROM t_mv_resumo_uf_ano").collect()
    assert [tuple(r) for r in got] == [(2022, "PR", 1)]


@pytest.mark.parametrize("full", [65_536, 2])
def test_queue_records_without_a_time_are_numbered_first(spark, monkeypatch, full):
    from roadstar.plans import stages

    monkeypatch.setattr(stages, "FULL_SECOND", full)
    arrivals = [(None, 7, 1), (None, 7, 2), (None, 8, 1), (T0, 3, 1), (T0, 3, 2), (T0, 5, 1),
                (T0 + timedelta(milliseconds=5), 1, 1), (T0 + timedelta(seconds=1), 2, 1)]
    rows = spark.createDataFrame(
        [("acidentes_2022.csv", i, "2022-01-01", *a) for i, a in enumerate(arrivals, 1)][::-1],
        "source_file string, source_row long, data_inversa string, published_at timestamp, message_id long, record_no int",
    )
    wh = Warehouse(spark, run_folder(spark, "timeless"))
    assert stages.store_silver(wh, rows).stored == len(arrivals)
    assert {r["id"]: r["source_row"] for r in wh.read("silver").collect()} == {i: i for i in range(1, len(arrivals) + 1)}
