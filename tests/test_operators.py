"""Column functions, ordering operators, load semantics and checks on small hand-made rows."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from encore.functions import ids, numbers, times
from encore.operators import ordering, quality
from encore.operators.loads import Warehouse


def test_md5_id_and_second(spark):
    df = spark.createDataFrame([(139, 1541106106796)], "sid int, ts long")
    t = times.epoch_ms_to_second("ts")
    row = df.select(t.alias("t"), ids.md5_play_id(F.col("sid"), t).alias("id")).first()
    assert row["t"] == dt.datetime(2018, 11, 1, 21, 1, 46)
    assert row["id"] == "e30eb65b5ce5534fed9764a7996916ec"


def test_ms_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1541106106999,)], "ts long")
        row = df.select(times.epoch_ms_to_timestamp("ts"), times.epoch_ms_to_second("ts")).first()
        assert row[0] == dt.datetime(2018, 11, 1, 21, 1, 46, 999000)
        assert row[1] == dt.datetime(2018, 11, 1, 21, 1, 46)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_calendar_edges(spark):
    df = spark.createDataFrame([(dt.date(2018, 11, 25),), (dt.date(2018, 12, 31),), (dt.date(2019, 1, 6),)], "d date")
    d = F.col("d")
    rows = df.select(times.weekday_monday0(d), times.weekday_sunday0(d), times.iso_week(d), times.year(d)).collect()
    assert [tuple(r) for r in rows] == [(6, 0, 47, 2018), (0, 1, 1, 2018), (6, 0, 1, 2019)]


def test_decimal_scale_rounds_shortest_form(spark):
    df = spark.createDataFrame([(1.005,), (-1.005,), (200.99,), (None,)], "x double")
    rows = df.select(numbers.to_scale("x", 10, 2), numbers.truncate_to_whole("x")).collect()
    assert [(str(a) if a is not None else None, str(b) if b is not None else None) for a, b in rows] == [
        ("1.01", "1"), ("-1.01", "-1"), ("200.99", "200"), (None, None)]


def test_user_id_parsing(spark):
    df = spark.createDataFrame([("7",), ("",), ("007",), ("-1",), (" 7",), ("99999999999",), (None,)], "u string")
    assert [r[0] for r in df.select(numbers.user_id("u")).collect()] == [7, None, 7, None, None, None, None]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_dense_sequence_matches_row_number(spark, parts):
    rnd = random.Random(parts)
    rows = [(rnd.randint(0, 20), rnd.choice(["a", "b", None]), i % 5) for i in range(500)]
    rows += rows[:40]  # repeated rows each get their own id
    df = spark.createDataFrame(rows, "k int, s string, v int").repartition(5)
    got = ordering.dense_sequence(df, ["k", "s", "v"], "id", start=1, partitions=parts)
    want = df.select(F.row_number().over(Window.orderBy("k", "s", "v")).alias("id"), "k", "s", "v")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == sorted(map(tuple, want.collect()), key=lambda r: r[0])


def test_first_and_last_per_key(spark):
    df = spark.createDataFrame(
        [(1, 3, "c", "x"), (1, 1, "a", "y"), (1, 2, "b", "z"), (2, None, "n", "w"), (2, 5, "m", "v")],
        "k int, o int, a string, b string",
    )
    out = ordering.first_and_last_per_key(df, ["k"], ["o"], ["a"], ["b"]).orderBy("k").collect()
    assert [tuple(r) for r in out] == [(1, "a", "x"), (2, "n", "v")]


@pytest.fixture()
def warehouse(spark):
    return Warehouse(spark, "t_" + next(tempfile._get_candidate_names()), tempfile.mkdtemp(prefix="wh-")).create()


def test_insert_if_absent_first_wins_and_reruns(spark, warehouse):
    b1 = spark.createDataFrame([("s1", "first", 2), ("s1", "second", 1), ("s2", "x", 3)], "id string, v string, o int")
    b2 = spark.createDataFrame([("s1", "late", 0), ("s3", "y", 4)], "id string, v string, o int")
    for batch in (b1, b2, b1):
        warehouse.insert_if_absent(batch, "t", ["id"], ["o"], columns=["id", "v"])
    assert sorted(map(tuple, warehouse.table("t").collect())) == [("s1", "second"), ("s2", "x"), ("s3", "y")]


def test_upsert_updates_only_named_columns(spark, warehouse):
    b1 = spark.createDataFrame([(1, "Ann", "free", 1), (1, "Anne", "paid", 2)], "id int, name string, level string, o int")
    b2 = spark.createDataFrame([(1, "Annie", "free", 3), (2, "Bo", "paid", 4)], "id int, name string, level string, o int")
    for batch in (b1, b2, b2):
        warehouse.upsert(batch, "users", ["id"], ["o"], update=["level"], columns=["id", "name", "level"])
    assert sorted(map(tuple, warehouse.table("users").collect())) == [(1, "Ann", "free"), (2, "Bo", "paid")]


def test_replace_partitions_clears_empty_dates(spark, warehouse):
    df = spark.createDataFrame(
        [("a", dt.date(2018, 12, 24)), ("b", dt.date(2018, 12, 25)), ("c", dt.date(2018, 12, 26))], "x string, ds date"
    )
    warehouse.replace_partitions(df, "f", "ds", ["2018-12-24", "2018-12-25", "2018-12-26"])
    warehouse.replace_partitions(df, "f", "ds", ["2018-12-24"])
    warehouse.replace_partitions(df.where("x = 'a'"), "f", "ds", ["2018-12-24", "2018-12-25"])
    assert sorted(r["x"] for r in warehouse.table("f").collect()) == ["a", "c"]


def test_append_twice_duplicates(spark, warehouse):
    df = spark.createDataFrame([(1,), (1,)], "x int")
    warehouse.append(df, "a")
    warehouse.append(df, "a")
    assert warehouse.table("a").count() == 4


def test_checks_run_all_and_name_failures(spark):
    checks = [
        quality.Check("ok", "SELECT 0", 0),
        quality.Check("bad_one", "SELECT 2", 0),
        quality.Check("bad_empty", "SELECT 1 WHERE false", 0),
    ]
    report = quality.run_checks(spark, checks)
    assert [tuple(r) for r in report.collect()] == [("ok", 0, 0, True), ("bad_one", 0, 2, False), ("bad_empty", 0, None, False)]
    with pytest.raises(quality.DataQualityError) as err:
        quality.assert_passed(report)
    assert err.value.failed == ["bad_one", "bad_empty"]


def test_null_counts_and_repeated_keys(spark):
    df = spark.createDataFrame([("a", None), ("a", ""), (None, "x")], "k string, v string")
    assert sorted(map(tuple, quality.null_counts(df).collect())) == [("k", 1, False), ("v", 1, False)]
    assert [tuple(r) for r in quality.repeated_keys(df, "k", "t").collect()] == [("t", "a", 2)]


def test_numbered_rows_keep_only_the_columns_asked_for(spark):
    rows = spark.createDataFrame([(3, "c", "x"), (1, "a", "y"), (2, "b", "z")], "place int, name string, other string")
    numbered = ordering.dense_sequence(rows, ["place"], "id", keep=["name"])
    assert sorted(map(tuple, numbered.collect())) == [(1, "a"), (2, "b"), (3, "c")]


def test_stored_snapshots_take_little_space(spark, tmp_path):
    wh = Warehouse(spark, "small_files", str(tmp_path)).create()
    wh.replace(spark.range(50_000).select(F.md5(F.col("id").cast("string")).alias("id")), "ids")
    stored = sum(os.path.getsize(f.removeprefix("file:")) for f in wh.table("ids").inputFiles())
    # An id is 32 hexadecimal digits, which carry 16 bytes.
    assert wh.table("ids").count() == 50_000 and stored < 50_000 * 24
