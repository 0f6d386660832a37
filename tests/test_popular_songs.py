"""Catalog joins when one song, or no song at all, makes up much of the log."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from encore.operators.quality import Tally, run_checks
from encore.plans import star

SHUFFLED = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def shuffled(spark):
    """A session that joins by shuffling, with fixed partitions, as for a catalog too large to broadcast."""
    before = {k: spark.conf.get(k, None) for k in SHUFFLED}
    for k, v in SHUFFLED.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _log(spark, rows=20_000):
    # Made-up plays: half of one song, a sixth without any song, the others of 3,000 songs.
    n = F.col("id")
    song = F.when(n % 2 == 0, "hit").when(n % 3 == 0, None).otherwise(F.concat(F.lit("s"), n % 3000))
    return spark.range(rows).select(
        n.alias("ts"), (n % 97).alias("sessionId"), (n % 11).alias("itemInSession"), song.alias("song"), F.lit("A").alias("artist"), F.lit(1.5).alias("length"))


def _catalog(spark):
    # Made-up songs; the popular one is listed twice.
    rows = [("S-hit-2", "hit"), ("S-hit-1", "hit")] + [(f"S{i}", f"s{i}") for i in range(0, 3000, 5)]
    return spark.createDataFrame([(f"{i}.json", i, t, "AR", "A", 1.5) for i, t in rows], "file_path string, song_id string, title string, artist_id string, artist_name string, duration double")


@pytest.mark.parametrize("join, copies", [(star.match_catalog, 2), (star.lookup_song, 1), (star.lookup_song_stored, 1)])
def test_a_popular_song_is_spread_and_keeps_its_matches(shuffled, join, copies):
    log = _log(shuffled)
    rows = join(log, _catalog(shuffled)).select("ts", "song", "song_id", F.spark_partition_id().alias("task")).collect()
    titles = {t: [] for t in {r.song for r in rows}}
    for r in _catalog(shuffled).collect():
        titles.setdefault(r.title, []).append(r.song_id)
    want = Counter((p.ts, s) for p in log.collect() for s in (sorted(titles.get(p.song, []))[:copies] or [None]))
    assert Counter((r.ts, r.song_id) for r in rows) == want
    tasks = Counter(r.task for r in rows)
    assert len(tasks) == 8 and max(tasks.values()) < 2 * len(rows) / 8


def test_only_frequent_keys_are_listed(spark):
    log = _log(spark)
    hit = log.where("song = 'hit'").select(F.xxhash64("song", "artist", "length")).first()[0]
    keys = [F.col(c) for c in ("song", "artist", "length")]
    assert hit in star.frequent_keys(log, keys)
    assert star.frequent_keys(log.where("song is null"), keys) == []
    assert star.frequent_keys(log.limit(0), keys) == []


@pytest.mark.parametrize("rows, want", [([(1,), (None,), (None,)], (3, 2)), ([], (0, 0))])
def test_rows_are_counted_while_written(spark, tmp_path, rows, want):
    tally = Tally(rows=F.count(F.lit(1)), missing=F.count_if(F.col("x").isNull()))
    tally.through(spark.createDataFrame(rows, "x int")).write.parquet(str(tmp_path / "t"))
    assert (tally["rows"], tally["missing"]) == want
    report = run_checks(spark, [tally.check("missing", "missing", 0)]).collect()
    assert [tuple(r) for r in report] == [("missing", 0, want[1], want[1] == 0)]
