"""Loading real folders: lines end at line feeds only, and every file is reported."""

import json

from encore.operators.loads import Warehouse
from encore.plans.folders import load_folders
from encore.session import run_namespace
from encore.sources.schemas import CSV_LOG_COLUMNS


def test_every_file_is_read_exactly_and_reported(spark, tmp_path):
    # Made-up file contents for the test.
    song = json.dumps({"song_id": "S", "title": "T", "duration": 1.5})
    files = {
        "landing/log_data/2018/a b+c.json": '{"ts":\r1}\r\n\n  {"ts":2,"ts":3} \n{"ts":4\n[1]\n\n',
        "landing/log_data/é/empty.json": "",
        "landing/log_data/none.json": "\n\n{broken",
        "landing/log_data/x.txt": '{"ts":1}',
        "event_data/one.csv": ",".join(CSV_LOG_COLUMNS) + "\r\n" + "A" + "," * 16 + "7\r\n\n" + '"B\rb"' + "," * 16,
        "event_data/deep/er/header.csv": ",".join(CSV_LOG_COLUMNS),
        "song_data/A/two.json": f"{song}\n{song}",
        "song_data/A/two.json.bak": song,
    }
    for name, body in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(body.encode())
    wh = Warehouse(spark, run_namespace("folders"), str(tmp_path / "wh")).create()
    report = load_folders(wh, str(tmp_path / "in")).collect()
    assert sorted(map(tuple, report), key=str) == sorted([
        ("staging_events", "landing/log_data/2018/a b+c.json", 2, 3),
        ("staging_events", "landing/log_data/é/empty.json", 0, None),
        ("staging_events", "landing/log_data/none.json", 0, None),
        ("staging_events_csv", "event_data/one.csv", 2, 4),
        ("staging_events_csv", "event_data/deep/er/header.csv", 0, None),
        ("staging_songs", "song_data/A/two.json", 2, 2),
    ], key=str)
    assert sorted((r.line_no, r.ts) for r in wh.table("staging_events").collect()) == [(1, 1), (3, 3)]
    assert sorted((r.line_no, r.artist, r.userId) for r in wh.table("staging_events_csv").collect()) == [(2, "A", 7), (4, "B\rb", None)]
