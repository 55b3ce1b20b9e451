"""Jobs over large tables move and store each row few times, with the same results; all rows here are made up."""

import json

from roadstar.model import RAW_VALUE_COLUMNS
from roadstar.sources import messages as msg


def landed(spark, rows):
    """Made-up landed rows: file, position, landing time and cause; the other columns hold null."""
    schema = "source_file string, source_row long, ingested_at timestamp_ntz, causa_acidente string"
    df = spark.createDataFrame(rows, schema)
    return df.selectExpr("*", *[f"cast(null as string) as {c}" for c in RAW_VALUE_COLUMNS if c not in df.columns])


def test_packing_counts_copies_once_and_moves_records_once(spark):
    from datetime import datetime

    early, late = datetime(2021, 1, 1), datetime(2022, 1, 1)
    places = {"f_2020.csv": [*range(10, 45), *range(200_000, 200_009), 900_000], "f_2021.csv": [7]}
    rows = [(f, r, early, f"c{r}") for f, rs in places.items() for r in rs]
    rows += [("f_2020.csv", r, late, "copy") for r in (10, 44, 200_003)] + [("f_2020.csv", None, early, "nowhere")]
    packed = msg.pack(landed(spark, rows), size=4)
    plan = packed._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if " Exchange hashpartitioning" in line and "_begun" in line]
    assert len(moved) == 1
    got = {(b["source_file"], b["batch_no"]): [(r["source_row"], r["causa_acidente"]) for r in json.loads(b["body"])] for b in packed.collect()}
    assert got == {(f, i // 4 + 1): [(r, f"c{r}") for r in rs[i:i + 4]] for f, rs in places.items() for i in range(0, len(rs), 4)}


def test_of_several_copies_the_earliest_decides_the_run(spark):
    from datetime import datetime

    from pyspark.sql import functions as F

    from roadstar.plans.stages import store_silver
    from roadstar.session import run_folder
    from roadstar.warehouse import Warehouse

    early, late = datetime(2020, 1, 1), datetime(2022, 1, 1)
    rows = landed(spark, [("f.csv", 200_000, early, "first"), ("f.csv", 200_000, late, "copy"), ("f.csv", 3, late, "second")])
    rows = rows.withColumn("data_inversa", F.lit("2020-01-01"))
    wh = Warehouse(spark, run_folder(spark, "copies"))
    assert store_silver(wh, rows, arrived=F.col("ingested_at") < F.lit(datetime(2021, 1, 1))).stored == 1
    assert [store_silver(wh, rows).stored for _ in range(2)] == [1, 0]
    got = [(r["id"], r["source_row"], r["causa_acidente"]) for r in wh.read("silver").orderBy("id").collect()]
    assert got == [(1, 200_000, "first"), (2, 3, "second")]


def test_joined_texts_come_apart_as_they_were(spark):
    from roadstar.operators.cleaning import JOINED_TEXTS, join_texts, split_texts

    # Made-up texts with control characters, which also tell joined texts apart.
    values = [None, "", "São Paulo", "a\x1fb", "\x00", "\x1f"]
    rows = [(i, *[values[(i + j) % 6 if i < 6 else 2 * (j % 2)] for j in range(len(JOINED_TEXTS))]) for i in range(8)]
    df = spark.createDataFrame(rows, ", ".join(["n int", *[f"{c} string" for c in JOINED_TEXTS]]))
    joined = join_texts(df)
    assert {r["n"] for r in joined.where("_joined is not null").collect()} == {6, 7}
    assert sorted(map(tuple, split_texts(joined).select(df.columns).collect())) == rows


def test_large_tables_are_shuffled_into_more_partitions(spark, tmp_path, monkeypatch):
    from roadstar import session

    spark.range(50_000).write.parquet(str(tmp_path / "numbers"))
    table = spark.read.parquet(str(tmp_path / "numbers"))
    before = spark.conf.get(session.PARTITIONS, None)
    monkeypatch.setattr(session, "PARTITION_BYTES", 4_000)
    with session.write_settings(spark, table):
        assert int(spark.conf.get(session.PARTITIONS)) > 8
    assert spark.conf.get(session.PARTITIONS, None) == before


def test_files_without_news_are_not_moved(spark):
    from roadstar.operators.cleaning import with_news

    schema = "source_file string, source_row long"
    rows = spark.createDataFrame([("old.csv", 1), ("old.csv", 2), ("new.csv", 1), ("new.csv", 2), (None, 3), ("old.csv", None)], schema)
    known = spark.createDataFrame([("old.csv", 1), ("old.csv", 2), ("new.csv", 1)], schema)
    got = {tuple(r) for r in with_news(rows, known).collect()}
    assert got == {("new.csv", 1), ("new.csv", 2), (None, 3), ("old.csv", None)}


def test_members_are_counted_and_numbered_from_one_shuffle(spark, tmp_path):
    from roadstar.model import LOCATION_ATTRIBUTES, LOCATION_KEY
    from roadstar.operators.dimensions import DIM_LOCATION, new_members

    columns = [*LOCATION_KEY, *LOCATION_ATTRIBUTES]
    spark.range(9).selectExpr("id", *[f"cast(id % 3 as string) {c}" for c in columns]).write.parquet(str(tmp_path / "silver"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = new_members(spark.read.parquet(str(tmp_path / "silver")), None, DIM_LOCATION)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert "ReusedExchange" in plan


def test_places_are_looked_up_last(spark):
    from roadstar import model
    from roadstar.operators.dimensions import DIMENSIONS
    from roadstar.operators.star import attach_keys
    from roadstar.warehouse import TABLE_SCHEMAS

    dims = {d.table: spark.createDataFrame([], TABLE_SCHEMAS[d.table]) for d in DIMENSIONS}
    keyed = attach_keys(spark.createDataFrame([], model.SILVER_SCHEMA), dims)
    joins = [line for line in keyed._jdf.queryExecution().analyzed().toString().splitlines() if "Join LeftOuter" in line]
    assert "municipio" in joins[0] and not any("municipio" in j for j in joins[1:])


def test_stored_tables_are_packed_closely(spark):
    from roadstar.session import stored

    assert all(".zstd." in f for f in stored(spark.range(10), "packed").inputFiles())


def test_places_are_matched_by_numbers_first(spark):
    from roadstar import model
    from roadstar.operators.star import lookup_location
    from roadstar.warehouse import TABLE_SCHEMAS

    # Made-up places, with nulls that match nulls.
    places = [("PR", "A", "101", None), ("PR", None, "101", None), ("PR", "A", None, None), (None, "A", "101", None)]
    silver = spark.createDataFrame([dict(zip(model.LOCATION_KEY, p), id=i) for i, p in enumerate(places)], model.SILVER_SCHEMA)
    dim = spark.createDataFrame([dict(zip(model.LOCATION_KEY, p), sk_localizacao=i) for i, p in enumerate(places[:3])], TABLE_SCHEMAS["dim_localizacao"])
    found = lookup_location(silver, dim.hint("merge"))
    assert {r["id"]: r["sk_localizacao"] for r in found.collect()} == {0: 0, 1: 1, 2: 2, 3: None}
    sorts = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Sort [" in line]
    assert sorts and all("Sort [xxhash64(" in line for line in sorts)


def test_texts_stay_joined_until_silver(spark, monkeypatch):
    from pyspark.sql import functions as F

    from roadstar.plans.stages import store_silver
    from roadstar.session import run_folder
    from roadstar.warehouse import Warehouse

    columns = []
    monkeypatch.setattr(Warehouse, "remove_scratch", lambda wh, path: columns.extend(wh.spark.read.parquet(path).columns))
    rows = landed(spark, [("f.csv", 1, None, " a "), ("f.csv", 2, None, " É b\t")]).withColumn("data_inversa", F.lit("2020-01-01"))
    wh = Warehouse(spark, run_folder(spark, "joined"))
    store_silver(wh, rows)
    assert "_joined" in columns and "causa_acidente" not in columns
    assert [r["causa_acidente"] for r in wh.read("silver").orderBy("id").collect()] == ["a", "É b"]
