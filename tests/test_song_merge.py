"""Merged songs against a search for groups in plain Python."""

import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

from encore.operators.components import smallest_of_group
from encore.operators.loads import Warehouse
from encore.plans import song_merge
from encore.session import run_namespace
from tests.compare import data_dir

LOG = (
    "page string, song string, artist string, length double, ts long, sessionId int, itemInSession int, userId string, level string, "
    "location string, userAgent string"
)
SONGS = "file_path string, song_id string, title string, artist_name string, duration double, artist_id string, year int"


def _fold(text):
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold()).strip()


def _merged(songs, plays):
    """``songs`` are (song_id, title, artist_name, duration), ``plays`` (song, artist, length)."""
    group = {s[0]: {s[0]} for s in songs}
    first = {}
    for song_id, title, artist, duration in songs:
        if None not in (title, artist, duration):
            other = first.setdefault((_fold(title), _fold(artist), duration), song_id)
            if group[other] is not group[song_id]:
                group[other] |= group[song_id]
                for member in group[song_id]:
                    group[member] = group[other]
    names = {s[1:]: min(group[s[0]]) for s in songs if None not in s}
    counts = Counter(names.get(p) for p in plays if None not in p)
    return {(s, min(g), len(g), counts[min(g)]) for s, g in group.items()}


def test_chains_of_names_and_ids_are_one_song(spark, tmp_path):
    # Song i has two spellings; the second is the first one of song i + 1.
    chain = [(f"S{i:02}", f"T{j}" + " " * (i % 3), "Ä" if i % 2 else "ä", 1.0) for i in range(40) for j in (i, i + 1)]
    other = [("X2", "Straße", "B", 2.0), ("X1", "STRASSE", "b", 2.0), ("X3", "Strasse", "b", 2.1), ("Y1", None, "b", 2.0), ("Y2", None, "b", 2.0), ("X2", "Other", "B", 9.0)]
    songs = chain + other
    plays = [("T5", "Ä", 1.0), ("T5", "ä", 1.0), ("T39  ", "Ä", 1.0), ("Straße", "B", 2.0), ("Other", "B", 9.0), ("strasse", "b", 2.0), (None, "b", 2.0)] * 3
    catalog = spark.createDataFrame([(f"f{i}", *s, "A", 0) for i, s in enumerate(songs)], SONGS)
    log = spark.createDataFrame([("NextSong", *p, i, i, 0, "1", "free", "L", "ua") for i, p in enumerate(plays)], LOG)
    wh = Warehouse(spark, run_namespace("merge"), str(tmp_path)).create()
    got = {tuple(r) for r in song_merge.merge_songs(wh, log, catalog).collect()}
    assert got == _merged(songs, plays)
    assert sorted(r.song_id for r in wh.table("songs").collect()) == ["S00", "X1", "X3", "Y1", "Y2"]
    assert wh.table("songplays").count() == len(plays)
    once = catalog.join(wh.table("songs").select("song_id"), "song_id")
    assert song_merge.merged_ids(once).where("song_id <> kept_song_id").isEmpty()


def test_groups_equal_a_walk_along_the_links(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, n) for n in range(101, 150)] + [(200, 201), (202, 201), (203, 202)]
    rows = spark.createDataFrame([(str(a).zfill(3), str(b).zfill(3)) for a, b in links], "value string, other string")
    sizes = defaultdict(int)
    for r in smallest_of_group(rows).collect():
        sizes[r.smallest] += 1
    assert sizes == {"000": 61, "100": 50, "200": 4}
    assert smallest_of_group(rows.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_catalog_equals_a_search(spark, folder):
    path = data_dir(folder)
    rows = lambda df: [tuple(None if v != v else v for v in r) for r in df.itertuples(index=False)]
    log = pd.read_parquet(f"{path}/play_log.parquet")
    songs = pd.read_parquet(f"{path}/song_catalog.parquet")[["song_id", "title", "artist_name", "duration"]]
    want = _merged(rows(songs), rows(log[log.page == "NextSong"][["song", "artist", "length"]]))
    assert any(r[2] > 1 for r in want)
    assert {tuple(r) for r in song_merge.job_merge_songs(spark, path).collect()} == want
