"""Facts that arrive late or become complete late: repeated plays in later files, songs in later catalogs.

Both loads keep ``songplays`` partitioned by the UTC day of the event and leave alone the days that they
have nothing new for. Several dates or catalog folders can be loaded in one pass; the result is the same
as loading one after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.ids import md5_play_id, row_key
from encore.functions.times import epoch_ms_to_second, event_date
from encore.operators.loads import Warehouse
from encore.plans import star
from encore.plans.loading import PLAY_LOG_TEMPLATE, file_date
from encore.plans.matching import PLAYED, with_resolved_songs
from encore.plans.staging import dated_lines, warehouse_for
from encore.sources import tables
from encore.sources.schemas import PLAY_LOG_COLUMNS

FACTS = "songplays"
EVENT = [c for c in PLAY_LOG_COLUMNS if c != "file_path"]


def _days(df: DataFrame) -> list:
    """The distinct event days of ``df``; NULL for events without a time."""
    return [r[0] for r in df.select("event_date").distinct().collect()]


def _on(days: list):
    """Rows of one of ``days``, which lets a scan skip the partitions of all other days."""
    known = F.col("event_date").isin([F.lit(d) for d in days if d is not None])
    return known | F.col("event_date").isNull() if None in days else known


# -- late and repeated plays -------------------------------------------------------------------
def each_play_once(plays: DataFrame) -> DataFrame:
    """Plays that are equal in every column but the file as one row, with their earliest ``ds`` as ``file_date``.

    Equal plays are brought together first. Few repeat, so a task that merged them while it reads would hold all its plays.
    """
    return plays.repartition(*EVENT).groupBy("event_date", *EVENT).agg(F.min("ds").alias("file_date"))


def add_plays(wh: Warehouse, log: DataFrame, dates: list[str], template: str = PLAY_LOG_TEMPLATE) -> None:
    """Store the plays in the files of ``dates`` that are not stored yet, each under the day it happened.

    Plays that are equal in every column but the file are one play, whether one load brings them or
    several; ``file_date`` keeps the earliest date that did. New plays are appended in one write that
    becomes visible as a whole, so a rerun, also after a failure, adds what is missing and nothing else.
    """
    plays = dated_lines(star.plays(log), template, dates).withColumn("event_date", event_date("ts"))
    batch = each_play_once(plays).withColumn("play_key", row_key(EVENT))
    if wh.exists(FACTS):
        stored = wh.table(FACTS).where(_on(_days(plays))).select("play_key")
        batch = batch.join(stored, "play_key", "left_anti")
    columns = ["play_key", "file_date", *EVENT, "event_date"]
    wh.append(batch.select(*columns).hint("rebalance", "event_date"), FACTS, partition_by=["event_date"])


def late_report(wh: Warehouse, log: DataFrame) -> DataFrame:
    """What the files of every date gave each event day, if dates are loaded in ascending order.

    ``added`` plays were new, ``skipped`` ones repeat a play of the same or an earlier load, and ``total``
    is what the day holds afterwards.
    """
    keys = ["file_date", "event_date"]
    read = star.plays(log).groupBy(file_date().alias("file_date"), event_date("ts").alias("event_date")).agg(F.count(F.lit(1)).alias("read"))
    new = wh.table(FACTS).groupBy(*keys).agg(F.count(F.lit(1)).alias("added"))
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"n.{k}")) for k in keys]
    added = F.coalesce("added", F.lit(0))
    counts = read.alias("r").join(new.alias("n"), same, "left").select(*[f"r.{k}" for k in keys], added.alias("added"), (F.col("read") - added).alias("skipped"))
    return counts.withColumn("total", F.sum("added").over(Window.partitionBy("event_date").orderBy("file_date")))


def job_late_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up with all dated files of the folder but the newest, then load those as a daily run does."""
    log = tables.play_log(spark, data_dir)
    dates = sorted(str(r[0]) for r in log.select(file_date()).distinct().collect() if r[0] is not None)
    wh = warehouse_for(spark, "job_late_plays")
    for batch in (dates[:-1], dates[-1:]):
        add_plays(wh, log, batch)
    return late_report(wh, log)


# -- songs that arrive after their plays -------------------------------------------------------
def store_without_songs(wh: Warehouse, play_rows: DataFrame) -> None:
    """Store all plays as facts that know the played title but no catalog song yet."""
    start = epoch_ms_to_second("ts")
    by_day = lambda rows: rows.hint("rebalance", "event_date")
    dated = star.with_short_texts(play_rows.select(*star.FACT_SOURCES, *PLAYED, start.cast("date").alias("event_date")), by_day)
    unknown = [F.lit(None).cast("string").alias(c) for c in ("song_id", "artist_id", "song_from")]
    facts = star.fact_columns(dated.select("*", *unknown), md5_play_id(F.col("sessionId"), start), start, extra=[*PLAYED, "song_from", "event_date"])
    wh.append(facts.select(*[c for c in facts.columns if c != "event_date"], "event_date"), FACTS, partition_by=["event_date"])


def fill_songs(wh: Warehouse, catalog: DataFrame) -> None:
    """Give stored plays without a song the one that newly arrived ``catalog`` rows name.

    ``catalog`` has the folder of each row as ``folder``. Title, artist and duration must be equal. The
    first folder with a match wins, then the smallest song id; ``song_from`` keeps the folder. A play that
    has a song keeps it, and one without a time gets none. Only event days with plays to fill are rewritten, and a second run finds none.

    Open plays are counted per title first, so a popular song is one row when it meets the catalog.
    """
    match = F.min(F.struct("folder", "song_id", "file_path", "artist_id")).alias("m")
    songs = catalog.groupBy(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length")).agg(match)
    open_plays = wh.table(FACTS).where("song_id is null and event_date is not null").groupBy("event_date", *PLAYED).agg(F.count(F.lit(1)).alias("plays"))
    given = ["song_id", "artist_id", "song_from"]
    found = open_plays.join(songs, PLAYED).select("event_date", *PLAYED, "plays", "m.song_id", "m.artist_id", F.col("m.folder").alias("song_from"))
    wh.replace(found.groupBy(*PLAYED, *given).agg(F.sum("plays").alias("plays"), F.collect_set("event_date").cast("array<date>").alias("days")), "found_songs")
    found = wh.table("found_songs")
    days = _days(found.select(F.explode("days").alias("event_date")))
    if not days:
        return
    facts = wh.table(FACTS)
    stored = facts.where(_on(days))
    # The id follows from other columns, so the join need not move it.
    still_open = stored.where("song_id is null").drop("songplay_id", *given)
    filled = with_resolved_songs(still_open, found, tuple(given)).withColumn("songplay_id", md5_play_id(F.col("session_id"), F.col("start_time")))
    wh.replace_partitions(stored.where("song_id is not null").unionByName(filled), FACTS, "event_date", days)


def fill_report(wh: Warehouse, folders: DataFrame) -> DataFrame:
    """For each of ``folders (folder)``, in ascending order: the plays it gave a song, and those still without."""
    given = wh.table(FACTS).groupBy("song_from").agg(F.count(F.lit(1)).alias("filled"))
    listed = folders.join(given.withColumnRenamed("song_from", "folder"), "folder", "left").select("folder", F.coalesce("filled", F.lit(0)).alias("filled"))
    until_now = F.sum("filled").over(Window.orderBy("folder"))
    return listed.select("folder", "filled", (F.lit(wh.table(FACTS).count()) - until_now).alias("missing"))


def job_fill_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the folder's plays, then let the catalog arrive: all of its folders but the last, then that one."""
    catalog = tables.song_catalog(spark, data_dir).withColumn("folder", F.split_part("file_path", F.lit("/"), F.lit(2)))
    wh = warehouse_for(spark, "job_fill_songs")
    store_without_songs(wh, star.plays(tables.play_log(spark, data_dir)))
    newest = catalog.agg(F.max("folder")).first()[0]
    for arrived in (catalog.where(F.col("folder") < newest), catalog.where(F.col("folder") == newest)):
        fill_songs(wh, arrived)
    return fill_report(wh, catalog.select("folder").distinct())


# DuckDB statements of the same results, over views named like the input tables.
_EVENT = ", ".join(f'"{c}"' for c in EVENT)
JOB_LATE_PLAYS_SQL = f"""
WITH plays AS (
  SELECT *, CAST(regexp_extract(file_path, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE) AS file_date, CAST(epoch_ms(ts) AS DATE) AS event_date
  FROM play_log WHERE page = 'NextSong'),
numbered AS (SELECT *, row_number() OVER (PARTITION BY {_EVENT} ORDER BY file_date) AS n FROM plays),
counts AS (
  SELECT file_date, event_date, count(*) FILTER (n = 1) AS added, count(*) FILTER (n > 1) AS skipped FROM numbered GROUP BY ALL)
SELECT *, CAST(sum(added) OVER (PARTITION BY event_date ORDER BY file_date) AS BIGINT) AS total FROM counts
"""

JOB_FILL_SONGS_SQL = """
WITH catalog AS (SELECT *, split_part(file_path, '/', 2) AS folder FROM song_catalog),
firsts AS (SELECT title, artist_name, duration, min(folder) AS folder FROM catalog GROUP BY ALL),
filled AS (
  SELECT f.folder, count(*) AS filled FROM play_log p
  JOIN firsts f ON p.song = f.title AND p.artist = f.artist_name AND p.length = f.duration WHERE p.page = 'NextSong' GROUP BY ALL)
SELECT folder, coalesce(filled, 0) AS filled,
       CAST((SELECT count(*) FROM play_log WHERE page = 'NextSong') - sum(coalesce(filled, 0)) OVER (ORDER BY folder) AS BIGINT) AS missing
FROM (SELECT DISTINCT folder FROM catalog) LEFT JOIN filled USING (folder)
"""
