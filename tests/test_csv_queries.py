"""Queries over the CSV log and the file manifest on hand-made lines, with results worked out by hand."""

from __future__ import annotations

import pytest

from encore.plans import loading, serving, staging

HEADER = "artist,auth,firstName,gender,itemInSession,lastName,length,level,location,method,page,registration,sessionId,song,status,ts,userId"
# Made-up log lines. Two files; the second corrects a play of the first.
A = [
    HEADER,
    'Ann,In,Jo,F,0,Li,10.5,free,"Rome, IT",PUT,NextSong,1.5E+12,5,"Say ""hi""",200,1.54384E+12,7',
    ",In,Jo,F,1,Li,,free,,GET,Home,1.5E+12,5,,200,1.54384E+12,7",
    " ,In,Jo,F,2,Li,20,free,,PUT,NextSong,x,5, Été ,200,1.54385E+12,7",
    'Bob,Out,,,0,,30,paid,,PUT,NextSong,,6,"Say ""hi""",2 0,,',
]
B = [
    HEADER,
    "Cy,In,Jo,F,0,Lee,11,paid,,PUT,NextSong,1.5E+12,5,Other,200,1.54386E+12,7",
    'Dee,In,Al,M,3,Ma,12,paid,,PUT,NextSong,1.5E+12,8,"Say ""hi""",-1,1.54386E+12,2',
    'Dee,In,Al,M,4,May,12,paid,,PUT,NextSong,1.5E+12,8,"Say ""hi""",+3,1.54386E+12,2',
]
FIRST, SECOND = "event_data/a.csv", "event_data/b.csv"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("csv-log")
    rows = [(f, i, line) for f, lines in ((SECOND, B), (FIRST, A)) for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "file_path string, line_no int, line string").write.parquet(str(path / "csv_lines.parquet"))
    log = ['{"ts":1}', " ", ' {"ts":2} ', '{"ts":', "[1]", '{"ts":1}']
    rows = [("landing/log_data/x.json", i, line) for i, line in enumerate(log, 1)] + [("landing/log_data/y.json", 1, "")]
    spark.createDataFrame(rows, "file_path string, line_no int, line string").write.parquet(str(path / "log_lines.parquet"))
    return str(path)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _same(df, want):
    assert _rows(df) == sorted(want, key=repr)


def test_stored_tables_keep_the_last_line_of_a_key(spark, folder):
    _same(
        serving.table_session_items(spark, folder),
        [(5, 0, 7, "Cy", "Other", 11.0), (5, 2, 7, " ", " Été ", 20.0), (6, 0, None, "Bob", 'Say "hi"', 30.0),
         (8, 3, 2, "Dee", 'Say "hi"', 12.0), (8, 4, 2, "Dee", 'Say "hi"', 12.0)],
    )
    _same(
        serving.table_user_sessions(spark, folder),
        [(7, 5, 0, "Cy", "Other", "Jo", "Lee"), (7, 5, 2, " ", " Été ", "Jo", "Li"),
         (2, 8, 3, "Dee", 'Say "hi"', "Al", "Ma"), (2, 8, 4, "Dee", 'Say "hi"', "Al", "May")],
    )
    _same(
        serving.table_song_listeners(spark, folder),
        [('Say "hi"', 7, "Jo", "Li"), (" Été ", 7, "Jo", "Li"), ("Other", 7, "Jo", "Lee"), ('Say "hi"', 2, "Al", "May")],
    )


def test_lookups_answer_for_the_first_line(spark, folder):
    _same(serving.query_session_item(spark, folder), [("Cy", "Other", 11.0)])
    _same(serving.query_user_session(spark, folder), [(1, 0, "Cy", "Other", "Jo", "Lee"), (2, 2, " ", " Été ", "Jo", "Li")])
    _same(serving.query_song_listeners(spark, folder), [(1, 2, "Al", "May"), (2, 7, "Jo", "Li")])


def test_quoted_csv_brings_every_character_back(spark, folder):
    rows = _rows(serving.write_csv_quoted(spark, folder))
    assert len(rows) == 6
    assert ("Ann", "Jo", "F", "0", "Li", "10.5", "free", "Rome, IT", "5", 'Say "hi"', "7") in rows
    assert (" ", "Jo", "F", "2", "Li", "20", "free", "", "5", " Été ", "7") in rows
    assert ("Bob", "", "", "0", "", "30", "paid", "", "6", 'Say "hi"', "") in rows


def test_csv_fields_are_filtered_cut_and_typed(spark, folder):
    lines = lambda df: _rows(df.select("file_path", "line_no"))
    every = [(FIRST, n) for n in (2, 3, 4, 5)] + [(SECOND, n) for n in (2, 3, 4)]
    assert lines(staging.filter_has_artist(spark, folder)) == [x for x in every if x != (FIRST, 3)]
    cut = staging.project_event_extract(spark, folder)
    assert lines(cut) == every and len(cut.columns) == 13
    assert (FIRST, 3, None, "Jo", "F", "1", "Li", None, "free", None, "5", None, "7") in _rows(cut)
    numbers = {r[:2]: r[2:] for r in _rows(staging.parse_numbers(spark, folder))}
    assert sorted(numbers) == every
    assert numbers[FIRST, 2] == (0, 5, 200, 7, 10.5, 1543840000000.0, 1.5e12)
    assert numbers[FIRST, 4] == (2, 5, 200, 7, 20.0, 1543850000000.0, None)
    assert numbers[FIRST, 5] == (0, 6, None, None, 30.0, None, None)
    assert [numbers[SECOND, n][2] for n in (3, 4)] == [-1, 3]
    staged = {(r.file_path, r.line_no): r for r in staging.stage_csv(spark, folder).collect()}
    assert sorted(staged) == every
    first = staged[FIRST, 2]
    assert (first.ts, first.registration, first.userId, first.length, first.song) == (1543840000000, 1500000000000, 7, 10.5, 'Say "hi"')
    assert (staged[FIRST, 4].registration, staged[FIRST, 5].status, staged[FIRST, 5].userId) == (None, None, None)


def test_manifest_counts_lines_and_records(spark, folder):
    _same(staging.file_manifest(spark, folder), [("landing/log_data/x.json", 6, 3), ("landing/log_data/y.json", 1, 0)])


def test_merges_keep_the_last_line_and_replacing_leaves_one_copy(spark, tmp_path):
    play = "Ann,In,{},F,0,Li,1,free,,PUT,NextSong,1,5,{},200,1,{}"
    files = {"event_data/2018-12-31-events-000.csv": [("Old", "S", 7), ("Only", "T", 7), ("No", "S", "")],
             "event_data/2019-01-02-events-000.csv": [("Mid", "S", 7), ("New", "S", 7), ("Al", "S", 2)]}
    rows = [(f, i, line) for f, plays in files.items() for i, line in enumerate([HEADER, *(play.format(*p) for p in plays)], 1)]
    spark.createDataFrame(rows, "file_path string, line_no int, line string").write.parquet(str(tmp_path / "csv_lines.parquet"))
    _same(loading.upsert_rows(spark, str(tmp_path)), [("S", 7, "New", "Li"), ("T", 7, "Only", "Li"), ("S", 2, "Al", "Li")])
    songs = [("A1", "Ann", None), ("A1", "Ann", None), ("A1", "Ann", ""), ("A2", "Bob", "Rome")]
    spark.createDataFrame(songs, "artist_id string, artist_name string, artist_location string").write.parquet(str(tmp_path / "song_catalog.parquet"))
    _same(loading.load_replace(spark, str(tmp_path)), [("A1", "Ann", None), ("A1", "Ann", ""), ("A2", "Bob", "Rome")])
