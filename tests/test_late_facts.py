"""Late and repeated plays, and songs that arrive after their plays, on small made-up logs kept on disk."""

import datetime as dt
from collections import Counter

from encore.operators.loads import Warehouse
from encore.plans import audience, late_facts
from encore.session import run_namespace

LOG = (
    "file_path string, artist string, auth string, firstName string, gender string, itemInSession int, lastName string, length double, level string, "
    "location string, method string, page string, registration double, sessionId int, song string, status int, ts long, userAgent string, userId string"
)
DAY = 86_400_000
FIRST = dt.date(2018, 12, 3)
START = 1_543_795_200_000


def _row(file_day, day, session=1, song="S", page="NextSong", user="1", artist="A", length=1.5, agent=None):
    path = f"log_data/2018/12/2018-12-{3 + file_day:02}-events-000.json"
    return (path, artist, "Logged In", "F", None, 0, "L", length, "free", "X, Y", "PUT", page, None, session, song, 200, START + day * DAY, agent, user)


def _warehouse(spark, tmp_path):
    return Warehouse(spark, run_namespace("late"), str(tmp_path / "wh")).create()


def _files(tmp_path):
    return {str(f): f.stat().st_mtime_ns for f in (tmp_path / "wh" / "songplays").rglob("*.parquet")}


def _ds(*days):
    return [(FIRST + dt.timedelta(days=d)).isoformat() for d in days]


def test_late_and_repeated_plays_are_stored_once(spark, tmp_path):
    wh = _warehouse(spark, tmp_path)
    rows = [
        _row(0, 0), _row(0, 0), _row(0, 0, session=2), _row(0, 0, page="Home"), _row(1, 1), _row(1, 0), _row(1, 0, session=3),
        _row(2, 2), _row(2, 0, agent="ua"), _row(2, 1),
    ]
    log = spark.createDataFrame(rows, LOG)
    late_facts.add_plays(wh, log, _ds(0, 1))
    before = _files(tmp_path)
    late_facts.add_plays(wh, log, _ds(2))
    after = _files(tmp_path)
    assert before.items() <= after.items()
    assert all("event_date=2018-12-04" not in f for f in after.keys() - before.keys())
    got = {tuple(r) for r in late_facts.late_report(wh, log).collect()}
    day = lambda n: FIRST + dt.timedelta(days=n)
    want = {(day(0), day(0), 2, 1, 2), (day(1), day(1), 1, 0, 1), (day(1), day(0), 1, 1, 3), (day(2), day(2), 1, 0, 1), (day(2), day(0), 1, 0, 4), (day(2), day(1), 0, 1, 1)}
    assert got == want
    for again in (_ds(2), _ds(0), _ds(0, 1, 2)):
        late_facts.add_plays(wh, log, again)
    assert {tuple(r) for r in late_facts.late_report(wh, log).collect()} == want


def test_a_song_once_given_stays(spark, tmp_path):
    wh = _warehouse(spark, tmp_path)
    plays = [_row(0, 0), _row(0, 0), _row(0, 1, song="T"), _row(0, 2, song="U"), _row(0, 0, length=None), _row(0, 0, song=None)]
    late_facts.store_without_songs(wh, spark.createDataFrame(plays, LOG))
    songs = [
        ("B", "song_data/B/1", "S", "A", 1.5, "S2", "A2"), ("B", "song_data/B/2", "S", "A", 1.5, "S3", "A3"), ("C", "song_data/C/1", "S", "A", 1.5, "S1", "A1"),
        ("C", "song_data/C/2", "T", "A", 1.5, "T1", "A1"), ("D", "song_data/D/1", None, "A", 1.5, "N", "A1"), ("D", "song_data/D/2", "T", "a", 1.5, "T0", "A1"),
    ]
    catalog = spark.createDataFrame(songs, "folder string, file_path string, title string, artist_name string, duration double, song_id string, artist_id string")
    late_facts.fill_songs(wh, catalog.where("folder = 'B'"))
    before = _files(tmp_path)
    late_facts.fill_songs(wh, catalog.where("folder > 'B'"))
    after = _files(tmp_path)
    changed = {f.split("event_date=")[1][:10] for f in dict(before.items() ^ after.items())}
    assert changed == {"2018-12-04"}
    report = [tuple(r) for r in late_facts.fill_report(wh, catalog.select("folder").distinct()).orderBy("folder").collect()]
    assert report == [("B", 2, 4), ("C", 1, 3), ("D", 0, 3)]
    got = Counter((r.song, r.length, r.song_id, r.artist_id) for r in wh.table("songplays").collect())
    assert got == {("S", 1.5, "S2", "A2"): 2, ("T", 1.5, "T1", "A1"): 1, ("U", 1.5, None, None): 1, ("S", None, None, None): 1, (None, 1.5, None, None): 1}
    late_facts.fill_songs(wh, catalog)
    assert _files(tmp_path) == after


def test_a_song_found_on_several_days_is_one_row(spark, tmp_path):
    wh = _warehouse(spark, tmp_path)
    plays = [_row(0, 0, agent="ua"), _row(0, 1), _row(0, 1, session=2), _row(0, 2, song="T")]
    late_facts.store_without_songs(wh, spark.createDataFrame(plays, LOG))
    ids = lambda: Counter((r.songplay_id, r.user_agent, r.location) for r in wh.table("songplays").collect())
    before = ids()
    catalog = spark.createDataFrame([("B", "song_data/B/1", "S", "A", 1.5, "S2", "A2")], "folder string, file_path string, title string, artist_name string, duration double, song_id string, artist_id string")
    late_facts.fill_songs(wh, catalog)
    assert [(r.song, r.plays, len(r.days)) for r in wh.table("found_songs").collect()] == [("S", 3, 2)]
    assert ids() == before and len(before) == 4


def test_monthly_listeners_count_days_and_gaps(spark):
    heard = {("1", "A"): [0, 1, 29, 60], ("2", "A"): [28], ("1", "B"): [0], ("x", "B"): [5], ("3", "C"): [90]}
    log = spark.createDataFrame([_row(0, d, user=u, artist=a) for (u, a), days in heard.items() for d in days * 2], LOG)
    want = {}
    for day in range(91):
        for artist in "ABC":
            n = sum(u != "x" and a == artist and any(day - 28 < d <= day for d in days) for (u, a), days in heard.items())
            if n:
                want[artist, FIRST + dt.timedelta(days=day)] = n
    assert {(r.artist, r.day): r.listeners for r in audience.monthly_listeners(log).collect()} == want


def test_weeks_without_returning_listeners_are_listed(spark):
    log = spark.createDataFrame([_row(0, 0, user="1"), _row(0, 6, user="2"), _row(0, 21, user="1"), _row(0, 14, user="3"), _row(0, 40, user="")], LOG)
    got = [tuple(r)[1:] for r in audience.listener_retention(log).orderBy("cohort_week", "weeks_later").collect()]
    assert got == [(0, 2, 2), (1, 2, 0), (2, 2, 0), (3, 2, 1), (0, 1, 1), (1, 1, 0)]
    assert audience.listener_retention(log.limit(0)).count() == 0 == audience.monthly_listeners(log.limit(0)).count()
