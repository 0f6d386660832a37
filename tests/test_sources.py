"""Line and file parsers against plain-Python readings of the same text."""

import csv
import json
import re
from collections import Counter

import pandas as pd
import pytest

from encore.plans import staging
from encore.sources import csv_lines
from encore.sources.schemas import CATALOG_FIELDS, CSV_LOG_COLUMNS, LOG_FIELDS
from tests import compare


def _typed(obj, fields):
    out = []
    for key, wire in fields:
        v = obj.get(key)
        if wire == "string":
            out.append(v if isinstance(v, str) else None)
        elif wire in ("int", "bigint"):
            bound = 2**31 if wire == "int" else 2**63
            ok = isinstance(v, int) and not isinstance(v, bool) and -bound <= v < bound
            out.append(v if ok else None)
        else:
            out.append(float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None)
    return out


def _record(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _norm(rows):
    return Counter(tuple(None if (isinstance(v, float) and v != v) else v for v in r) for r in rows)


# Made-up log lines for the test, covering the shapes a landing folder can hold.
EDGE_LINES = [
    '{"artist":"A","itemInSession":1,"ts":1541106106796,"userId":"7","length":200.5}',
    '   {"artist":"B","itemInSession":"7","ts":1541106106796.0,"userId":""}   ',
    '{"artist":"C\\u00e9\\/x","sessionId":"s-1","userid":"9","sessionTag":"t"}',
    '{"artist":"D","ts":15411061',
    '',
    '   ',
    '{"a":1} {"b":2}',
    '{"a":1},{"b":2}',
    '[1,2]',
    '{"artist":7,"length":"200.5","registration":1523711842927.0}',
    '{"itemInSession":3000000000,"status":200}',
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_log_lines_match_python(spark, folder):
    data = compare.data_dir(folder)
    got = _norm(staging.scan_json_tree(spark, data).collect())
    pdf = pd.read_parquet(f"{data}/log_lines.parquet")
    want = _norm(
        (fp, ln, *_typed(o, LOG_FIELDS))
        for fp, ln, line in pdf.itertuples(index=False)
        if fp.startswith("landing/log_data/") and fp.endswith(".json") and (o := _record(line)) is not None
    )
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalog_records_match_python(spark, folder):
    data = compare.data_dir(folder)
    pdf = pd.read_parquet(f"{data}/catalog_files.parquet")
    first, every = [], []
    for path, body in pdf.itertuples(index=False):
        if not path.endswith(".json"):
            continue
        if (o := _record(body.split("\n")[0])) is not None:
            first.append((path, *_typed(o, CATALOG_FIELDS)))
        n = 0
        for line in body.split("\n"):
            if (o := _record(line)) is not None:
                n += 1
                every.append((path, n, *_typed(o, CATALOG_FIELDS)))
    assert _norm(staging.scan_json_first_record(spark, data).collect()) == _norm(first)
    assert _norm(staging.stage_catalog_auto(spark, data).collect()) == _norm(every)


def _csv_rows(data):
    pdf = pd.read_parquet(f"{data}/csv_lines.parquet")
    for fp, ln, line in pdf.itertuples(index=False):
        if ln <= 1:
            continue
        fields = (next(csv.reader([line])) + [None] * 17)[:17]
        yield (fp, ln, *[None if f == "" else f for f in fields])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_lines_match_python(spark, folder):
    data = compare.data_dir(folder)
    assert _norm(staging.scan_csv_dir(spark, data).collect()) == _norm(_csv_rows(data))


def test_csv_edge_fields(spark):
    # Made-up CSV lines for the test: quoted commas, doubled quotes, spaces, empty and quoted-empty fields.
    lines = [("e.csv", 1, ",".join(CSV_LOG_COLUMNS)),
             ("e.csv", 2, 'A "x",Logged In,"Smith, J","say ""hi""",  7 ,,"",1.54384E+12')]
    df = spark.createDataFrame(lines, "file_path string, line_no int, line string")
    row = csv_lines.split_lines(df).collect()[0]
    assert row["artist"] == 'A "x"' and row["firstName"] == "Smith, J" and row["gender"] == 'say "hi"'
    assert row["itemInSession"] == "  7 " and row["lastName"] is None and row["length"] is None
    typed = csv_lines.typed_log(csv_lines.split_lines(df)).collect()[0]
    assert typed["itemInSession"] is None
    assert typed["registration"] is None and typed["level"] == "1.54384E+12"


def test_exponent_text_to_bigint(spark):
    from encore.functions.numbers import text_to_double, text_to_whole_bigint

    df = spark.createDataFrame([("1.54384E+12",), ("12",), ("1.5",), (" 3",), ("x",)], "t string")
    got = [(r[0], r[1]) for r in df.select(text_to_whole_bigint("t"), text_to_double("t")).collect()]
    assert got == [(1543840000000, 1543840000000.0), (12, 12.0), (None, 1.5), (None, None), (None, None)]


SNAKE = lambda name: re.sub("([A-Z])", r"_\1", name).lower()


def _staged(path, keep=lambda file: True):
    """Log records as staging rows: whole registrations, user ids of digits only."""
    for fp, ln, line in pd.read_parquet(f"{path}/log_lines.parquet").itertuples(index=False):
        if keep(fp) and (o := _record(line)) is not None:
            row = dict(zip([n for n, _ in LOG_FIELDS], _typed(o, LOG_FIELDS)))
            user, registered = row["userId"] or "", row["registration"]
            row["userId"] = int(user) if re.fullmatch("[0-9]+", user) and int(user) < 2**31 else None
            row["registration"] = int(registered) if registered is not None and registered == int(registered) else None
            yield fp, ln, *row.values()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_staged_events_match_python(spark, folder):
    data = compare.data_dir(folder)
    want = _norm(_staged(data))
    by_name, by_path = staging.stage_json_auto(spark, data), staging.stage_json_paths(spark, data)
    assert by_path.columns == ["file_path", "line_no", *[SNAKE(n) for n, _ in LOG_FIELDS]]
    assert _norm(by_name.collect()) == want and _norm(by_path.collect()) == want
    day = re.search(r"\d{4}-\d\d-\d\d", next(_staged(data))[0])[0]
    dated = _norm(r[1:] for r in staging.stage_dated(spark, data, ds=day).collect())
    assert dated == _norm(_staged(data, lambda file: f"/{day}-" in file)) and dated
