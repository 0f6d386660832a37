"""JSON and CSV logs staged into one table, against parsers of the standard library."""

import csv
import json
import re
from decimal import Decimal

import pandas as pd
import pytest

from encore.operators.loads import Warehouse
from encore.plans import all_logs
from encore.session import run_namespace
from encore.sources import tables
from encore.sources.schemas import CSV_LOG_COLUMNS
from tests.compare import data_dir

INTEGERS = {"item_in_session": 2**31, "session_id": 2**31, "status": 2**31, "ts": 2**63}
NUMBERS = {"registration", "length"}
KEYS = {c: re.sub("_(.)", lambda m: m[1].upper(), c) for c in all_logs.COLUMNS[3:]}


def _digits(text, limit=2**31):
    return int(text) if text and re.fullmatch("[0-9]+", text, re.ASCII) and int(text) < limit else None


def _json_value(column, value):
    whole = type(value) is int
    if column == "user_id":
        return _digits(value) if type(value) is str else None
    if column in INTEGERS:
        return value if whole and -INTEGERS[column] <= value < INTEGERS[column] else None
    if column in NUMBERS:
        fits = (whole or type(value) is float) and (column == "length" or value == int(value))
        return (float if column == "length" else int)(value) if fits else None
    return value if type(value) is str else None


def _csv_value(column, text):
    if not text:
        return None
    if column in ("ts", "registration", "length"):
        try:
            number = Decimal(text)
        except ArithmeticError:
            return None
        return float(text) if column == "length" else int(number) if number == int(number) else None
    return _digits(text) if column in INTEGERS or column == "user_id" else text


def _staged(path):
    for name, number, line in pd.read_parquet(f"{path}/log_lines.parquet")[["file_path", "line_no", "line"]].itertuples(index=False):
        try:
            record = json.loads(line)
        except ValueError:
            continue
        if type(record) is dict:
            yield name, number, *[_json_value(c, record.get(k)) for c, k in KEYS.items()]
    for name, number, line in pd.read_parquet(f"{path}/csv_lines.parquet")[["file_path", "line_no", "line"]].itertuples(index=False):
        if number > 1:
            record = dict(zip(CSV_LOG_COLUMNS, next(csv.reader([line]), [])))
            yield name, number, *[_csv_value(c, record.get(k)) for c, k in KEYS.items()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_both_formats_equal_plain_parsers(spark, folder):
    path = data_dir(folder)
    got = all_logs.job_stage_all_logs(spark, path).collect()
    assert all(str(r.ds) in r.file_path for r in got)
    assert sorted(map(repr, (tuple(r)[1:] for r in got))) == sorted(map(repr, _staged(path)))


def test_staging_a_date_again_changes_only_that_date(spark, tmp_path):
    path = data_dir("sf0.001")
    logs = tables.log_lines(spark, path), tables.csv_lines(spark, path)
    wh = Warehouse(spark, run_namespace("logs"), str(tmp_path)).create()
    dates = all_logs.logged_dates(*logs)
    files = lambda: {str(f) for f in tmp_path.rglob("*.parquet")}
    rows = lambda: sorted(map(str, wh.table(all_logs.STAGED).collect()))
    all_logs.stage_logs(wh, *logs, dates)
    before, stored = files(), rows()
    all_logs.stage_logs(wh, *logs, dates[3:4])
    assert rows() == stored
    assert files() ^ before and all(f"ds={dates[3]}" in f for f in files() ^ before)
