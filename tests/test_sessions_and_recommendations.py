"""Session summaries from a restarted stream of made-up files, and recommended songs on whole logs."""

import re

import pytest
from encore.plans import recommend
from encore.sources import tables
from tests.compare import data_dir
from tests.listening import later_hits
from tests.test_late_facts import LOG, _row

UNTIL = 1_548_028_800_000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommended_songs_are_new_and_played_later(spark, folder):
    path = data_dir(folder)
    lists = {}
    for r in recommend.job_recommend_songs(spark, path).collect():
        lists.setdefault(r.user_id, {})[r.rank] = r.song_id
    hits, plain, known, songs = later_hits(path, [(u, s) for u, ranked in lists.items() for s in ranked.values()], UNTIL)
    assert lists.keys() == known.keys()
    for user, ranked in lists.items():
        new = songs - known[user]
        assert sorted(ranked) == list(range(1, min(10, len(new)) + 1))
        assert len(set(ranked.values())) == len(ranked) and set(ranked.values()) <= new
    assert plain >= 50 and hits >= 0.8 * plain


def test_few_songs_and_no_plays(spark):
    rows = [_row(0, 0, user=str(u), song=f"s{s}") for u in range(3) for s in range(u + 1)]
    catalog = spark.createDataFrame([(f"s{s}", "A", 1.5, f"S{s}") for s in range(9)], "title string, artist_name string, duration double, song_id string")
    log = spark.createDataFrame(rows, LOG)
    got = {tuple(r) for r in recommend.recommended_songs(log, catalog).collect()}
    assert got == {(0, 1, "S1"), (0, 2, "S2"), (1, 1, "S2")}
    assert recommend.recommended_songs(log.limit(0), catalog).count() == 0
