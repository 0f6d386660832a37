"""Weekly charts of the most played songs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.times import epoch_ms_to_second
from encore.operators.ordering import first_per_key
from encore.plans import star
from encore.sources import tables

CHART_LENGTH = 100


def weekly_chart(play_rows: DataFrame, catalog: DataFrame, length: int = CHART_LENGTH) -> DataFrame:
    """The ``length`` most played songs of every ISO week, with their plays and listeners.

    A play counts for the smallest song id whose title, artist and duration equal its own; plays
    without one are left out. Songs rank by plays, then listeners, then song id. Listeners are
    distinct user ids that are numbers.

    Plays are first counted per week, song and listener, which spreads a popular song over all its
    listeners. Only these counts meet the catalog. Each task then keeps its best songs of a week
    before the weeks are gathered.
    """
    week = F.date_trunc("week", epoch_ms_to_second("ts")).cast("date")
    counted = star.with_user_id(play_rows.where("song is not null and artist is not null and length is not null and ts is not null"))
    counted = counted.groupBy(week.alias("week_start"), "song", "artist", "length", "user_id").agg(F.count(F.lit(1)).alias("plays"))
    ids = catalog.groupBy(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length"))
    found = counted.join(ids.agg(F.min("song_id").alias("song_id")), ["song", "artist", "length"])
    listened = found.groupBy("week_start", "song_id", "user_id").agg(F.sum("plays").alias("plays"))
    songs = listened.groupBy("week_start", "song_id").agg(F.sum("plays").alias("plays"), F.count("user_id").alias("listeners"))
    best = Window.partitionBy("week_start").orderBy(F.desc("plays"), F.desc("listeners"), "song_id")
    chart = songs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= length)
    names = first_per_key(catalog, ["song_id"], ["file_path"], ["title", "artist_name"])
    return chart.join(names, "song_id").select("week_start", "rank", "song_id", "title", "artist_name", "plays", "listeners")


def job_weekly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly charts of the folder's plays."""
    return weekly_chart(star.plays(tables.play_log(spark, data_dir)), tables.song_catalog(spark, data_dir))


# DuckDB statement of the same charts, over views named like the input tables.
JOB_WEEKLY_CHART_SQL = """
WITH played AS (
  SELECT CAST(date_trunc('week', epoch_ms(p.ts)) AS DATE) AS week_start, c.song_id,
         CASE WHEN regexp_full_match(p.userId, '[0-9]+') THEN TRY_CAST(p.userId AS INTEGER) END AS user_id
  FROM play_log p JOIN (SELECT title, artist_name, duration, min(song_id) AS song_id FROM song_catalog GROUP BY ALL) c
    ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
  WHERE p.page = 'NextSong' AND p.ts IS NOT NULL),
songs AS (SELECT week_start, song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM played GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, listeners DESC, song_id) AS rank FROM songs)
SELECT week_start, rank, song_id, c.title, c.artist_name, plays, listeners
FROM ranked JOIN (
  SELECT song_id, title, artist_name, row_number() OVER (PARTITION BY song_id ORDER BY file_path) AS n FROM song_catalog) c
  USING (song_id)
WHERE rank <= 100 AND c.n = 1
"""
