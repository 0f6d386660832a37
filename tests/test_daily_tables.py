"""Daily merges into the query tables and the deletion of a listener, on files and rows kept on disk."""

import csv
import re
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from encore.operators.loads import Warehouse
from encore.plans import daily_tables
from encore.session import run_namespace
from encore.sources import tables
from encore.sources.schemas import CSV_LOG_COLUMNS
from tests.compare import data_dir

KEYS = {"session_item_hist": ("sessionId", "itemInSession"), "user_session_hist": ("userId", "sessionId", "itemInSession"), "song_title": ("song", "userId")}


def _lines(path):
    """The CSV lines with an artist, in order of file and line, as (date, fields)."""
    frame = pd.read_parquet(f"{path}/csv_lines.parquet").sort_values(["file_path", "line_no"])
    for name, number, line in frame.itertuples(index=False):
        fields = dict(zip(CSV_LOG_COLUMNS, [f or None for f in next(csv.reader([line]))]))
        for column in ("userId", "sessionId", "itemInSession"):
            text = fields.get(column) or ""
            fields[column] = int(text) if re.fullmatch("[0-9]+", text) and int(text) < 2**31 else None
        yield re.search(r"\d{4}-\d\d-\d\d", name)[0], number > 1 and fields.get("artist") and fields


def _day_by_day(path):
    """Each table as a dict that one date after another is written to, and the counts of each date."""
    days = {}
    for ds, fields in _lines(path):
        days.setdefault(ds, []).extend([fields] if fields else [])
    stored, report = {t: {} for t in KEYS}, set()
    for ds in sorted(days):
        for table, key in KEYS.items():
            batch = {k: f for f in days[ds] if None not in (k := tuple(f[c] for c in key))}
            new = len(batch.keys() - stored[table].keys())
            stored[table] |= batch
            report.add((ds, table, new, len(batch) - new, len(stored[table])))
    return stored, report


def _warehouse(spark, tmp_path):
    return Warehouse(spark, run_namespace("daily"), str(tmp_path / "wh")).create()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_merges_equal_a_dict(spark, folder):
    got = {(str(r.ds), *r[1:]) for r in daily_tables.job_daily_query_tables(spark, data_dir(folder)).collect()}
    assert got == _day_by_day(data_dir(folder))[1]


def test_reloading_the_newest_date_changes_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(daily_tables, "SESSIONS_A_PART", 5)
    path, wh = data_dir("sf0.01"), _warehouse(spark, tmp_path)
    stored, report = _day_by_day(path)
    dates = sorted({r[0] for r in report})
    lines = tables.csv_lines(spark, path)
    rows = lambda table: Counter(map(tuple, wh.table(table).collect()))
    files = lambda: {f: f.stat().st_mtime_ns for f in (tmp_path / "wh" / "session_item_hist").rglob("*.parquet")}
    daily_tables.merge_dates(wh, lines, dates[:-1])
    before = files()
    daily_tables.merge_dates(wh, lines, dates[-1:])
    after = files()
    assert len(before.items() & after.items()) > len(before) / 2 and before != after
    once = {table: rows(table) for table in KEYS}
    daily_tables.merge_dates(wh, lines, dates[-1:])
    assert {table: rows(table) for table in KEYS} == once
    for table, key in KEYS.items():
        columns = [re.sub("([A-Z])", r"_\1", c).lower() for c in key]
        got = {tuple(r[c] for c in columns): r for r in wh.table(table).collect()}
        assert got.keys() == stored[table].keys()
        assert all(got[k][n] == f[c] for k, f in stored[table].items() for n, c in (("song", "song"), ("first_name", "firstName")) if n in got[k])


def test_no_file_holds_a_forgotten_listener(spark, tmp_path):
    path, wh = data_dir("sf0.001"), _warehouse(spark, tmp_path)
    daily_tables.store_listening(wh, tables.play_log(spark, path), tables.song_catalog(spark, path), tables.csv_lines(spark, path))
    others = {t: Counter(map(tuple, wh.table(t).where("user_id <> 1 or user_id is null").collect())) for t in daily_tables.STORED_TABLES}
    report = {r.table_name: (r.rows_before, r.rows_after) for r in daily_tables.forget_listener(wh, 1).collect()}
    assert all(before > after == sum(others[t].values()) for t, (before, after) in report.items())
    for table in report:
        files = list((tmp_path / "wh" / table).rglob("*.parquet"))
        assert files and not any(1 in pq.ParquetFile(f).read(["user_id"])["user_id"].to_pylist() for f in files)
        assert Counter(map(tuple, wh.table(table).collect())) == others[table]
    again = daily_tables.forget_listener(wh, 1).collect()
    assert {r.table_name: r.rows_after for r in again} == {t: n for t, (_, n) in report.items()}
    assert all(r.rows_before == r.rows_after for r in again)


def test_parts_without_rows_are_emptied(spark, tmp_path):
    wh = _warehouse(spark, tmp_path)
    rows = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (None, 3)], "user_id int, part int")
    wh.replace_partitions(rows, "t", "part", [1, 2, 3])
    wh.delete_where("t", "part", F.col("user_id") >= 2, ["user_id"])
    assert sorted(map(str, (tuple(r) for r in wh.table("t").collect()))) == ["(1, 1)", "(None, 3)"]
    wh.replace_partitions(rows.limit(0), "t", "part", [1, 9])
    assert [tuple(r) for r in wh.table("t").collect()] == [(None, 3)]


def test_tables_cut_by_a_hash_are_not_built_to_find_their_parts(spark, monkeypatch):
    stored = {}
    monkeypatch.setattr(Warehouse, "replace_partitions", lambda wh, df, table, part, values, sort_by=(): stored.update({table: values}))
    data = data_dir("sf0.001")
    wh = Warehouse(spark, "unused", "unused")
    daily_tables.store_listening(wh, tables.play_log(spark, data), tables.song_catalog(spark, data), tables.csv_lines(spark, data))
    every = list(range(daily_tables.PARTS))
    assert [stored[t] for t in ("songplays", "users", "song_title")] == [every] * 3
