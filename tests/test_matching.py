"""Songs found despite differences in writing, against a search through the whole catalog."""

import unicodedata
from collections import Counter

import pandas as pd
import pytest

from encore.operators.loads import Warehouse
from encore.plans import matching
from encore.session import run_namespace
from tests.compare import data_dir


def _fold(text):
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold()).strip()


def _brute(plays, songs):
    """``plays`` are (song, artist, length), ``songs`` (file_path, title, artist_name, duration, song_id, artist_id)."""
    out = Counter()
    by_name = {}
    for s in songs:
        if None not in s[1:4]:
            by_name.setdefault((_fold(s[1]), _fold(s[2])), []).append(s)
    for play, n in Counter(plays).items():
        found = []
        if None not in play:
            for s in by_name.get((_fold(play[0]), _fold(play[1])), []):
                off = round(abs(s[3] - play[2]), 5)
                if off < 1:
                    found.append((s[1:4] != play, off, s[4], s[0], s[5]))
        best = min(found, default=None)
        out[(*play, n, "none" if best is None else "near" if best[0] else "exact", best and best[2], best and best[4])] += 1
    return out


PLAYS = "page string, song string, artist string, length double, ts long, sessionId int, itemInSession int, userId string, level string, location string, userAgent string"
SONGS = "file_path string, title string, artist_name string, duration double, song_id string, artist_id string"


def test_small_differences_in_writing_do_not_matter(spark, tmp_path):
    songs = [
        ("a", "Straße", "Café", 100.5, "S2", "A2"), ("b", "STRASSE ", "Café", 100.5, "S1", "A1"), ("c", "Song", "X", 10.0, "S3", "A3"),
        ("d", "Song", "X", 10.99999, "S4", "A4"), ("e", "Song", "X", 10.0, "S0", "A0"), ("f", None, "X", 10.0, "S5", "A5"), ("g", "①", "X", 5.0, "S6", "A6"),
    ]
    played = [
        ("Straße", "Café", 100.5), (" strasse", "CAFÉ", 99.50001), ("strasse", "café", 99.5), ("Song", "X", 10.0), ("song", "x", 11.5), ("Song", "X", 9.00001),
        ("Song", "X", None), (None, "X", 10.0), ("1", "X", 5.0), ("Song", "Y", 10.0),
    ] + [("Song", "X", 10.0)] * 3
    log = spark.createDataFrame([("NextSong", *p, i, i, 0, "1", "free", "L", "ua") for i, p in enumerate(played)] + [("Home", "Song", "X", 10.0, 1, 1, 1, "1", "free", "L", "ua")], PLAYS)
    wh = Warehouse(spark, run_namespace("match"), str(tmp_path)).create()
    got = matching.resolve_songs(wh, log, spark.createDataFrame(songs, SONGS))
    assert Counter(map(tuple, got.collect())) == _brute(played, songs)
    songs_of = {(r.song, r.artist, r.length): r.song_id for r in got.collect()}
    facts = Counter((r.session_id, r.song_id) for r in wh.table("songplays").collect())
    assert facts == Counter((i, songs_of[p]) for i, p in enumerate(played))


@pytest.mark.parametrize("share", [0.0, 0.001, 1.0])
def test_popular_songs_are_joined_like_others(spark, monkeypatch, share):
    monkeypatch.setattr(matching, "POPULAR_SHARE", share)
    log = spark.createDataFrame([("NextSong", "Hit" if i % 2 else f"s{i}", "X", 1.0, i, i, 0, "1", "free", "L", "ua") for i in range(200)], PLAYS)
    catalog = spark.createDataFrame([("a", "Hit", "X", 1.0, "H", "A")] + [(f"f{i}", f"s{i}", "X", 1.0, f"S{i}", "A") for i in range(0, 200, 4)], SONGS)
    found = matching.with_resolved_songs(log, matching.resolved_titles(log, catalog)).collect()
    assert sorted((r.ts, r.song_id) for r in found) == [(i, "H" if i % 2 else f"S{i}" if i % 4 == 0 else None) for i in range(200)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_equal_a_search_of_the_catalog(spark, folder):
    path = data_dir(folder)
    nothing = lambda rows: [tuple(None if isinstance(v, float) and v != v else v for v in r) for r in rows]
    log = pd.read_parquet(f"{path}/play_log.parquet")
    songs = pd.read_parquet(f"{path}/song_catalog.parquet")[["file_path", "title", "artist_name", "duration", "song_id", "artist_id"]]
    want = _brute(nothing(log[log.page == "NextSong"][["song", "artist", "length"]].itertuples(index=False)), nothing(songs.itertuples(index=False)))
    assert Counter(map(tuple, matching.job_resolve_songs(spark, path).collect())) == want
