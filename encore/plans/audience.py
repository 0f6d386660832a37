"""How audiences grow and last: weekly retention of new listeners and artists' monthly listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.times import epoch_ms_to_second, event_date
from encore.plans import star
from encore.sources import tables

MONTH_DAYS = 28


def listener_retention(play_rows: DataFrame) -> DataFrame:
    """How many of each week's new listeners play something in that week and in every later one.

    A listener is new in the ISO week of their first play. Weeks in which none of a cohort came back
    are listed with 0, up to the last week with a play by anyone. Plays without a numeric user id or a
    time are left out.

    Every map task first reduces a listener to a set of weeks, so a listener with many plays costs no
    more than others. What follows has one row per pair of weeks.
    """
    week = F.date_trunc("week", epoch_ms_to_second("ts")).cast("date")
    known = star.with_user_id(play_rows).where("user_id is not null and ts is not null")
    active = known.groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    pairs = active.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counted = pairs.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("listeners"))
    cohorts = counted.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "listeners"))).alias("by_week"), F.max("week").alias("last_week")
    )
    last_week = F.max("last_week").over(Window.partitionBy())
    every_week = F.sequence("cohort_week", "last_week", F.expr("interval 7 days"))
    rows = cohorts.withColumn("last_week", last_week).select("cohort_week", "by_week", F.posexplode(every_week).alias("weeks_later", "week"))
    return rows.select(
        "cohort_week",
        "weeks_later",
        F.try_element_at("by_week", "cohort_week").alias("cohort_size"),
        F.coalesce(F.try_element_at("by_week", "week"), F.lit(0)).alias("listeners"),
    )


def monthly_listeners(play_rows: DataFrame, days: int = MONTH_DAYS) -> DataFrame:
    """Distinct listeners of every artist over the last ``days`` days, for each day that has any.

    A play counts for its own day and the ``days - 1`` days after it, up to the last day with a play of
    any artist. Plays without an artist, a numeric user id or a time are left out.

    Each listener's days with an artist are merged into spans during which they count. Only the starts
    and ends of spans are added up per artist and day, so no play is copied to every day it counts for.
    """
    known = star.with_user_id(play_rows).where("user_id is not null and artist is not null and ts is not null")
    known = known.select("artist", "user_id", event_date("ts").alias("day"))
    heard = known.groupBy("artist", "user_id").agg(F.sort_array(F.collect_set("day")).alias("heard"))
    starts = F.filter("heard", lambda d, i: (i == 0) | (d > F.date_add(F.get("heard", i - 1), days)))
    lasts = F.filter("heard", lambda d, i: (i == F.size("heard") - 1) | (F.get("heard", i + 1) > F.date_add(d, days)))
    change = lambda day, by: F.struct(day.alias("day"), F.lit(by).alias("by"))
    changes = F.concat(F.transform(starts, lambda d: change(d, 1)), F.transform(lasts, lambda d: change(F.date_add(d, days), -1)))
    daily = heard.select("artist", F.explode(changes).alias("c")).groupBy("artist", "c.day").agg(F.sum("c.by").alias("by"))

    in_order = Window.partitionBy("artist").orderBy("day")
    steps = daily.where("by <> 0").select(
        "artist", "day", F.sum("by").over(in_order).alias("listeners"), F.date_sub(F.lead("day").over(in_order), 1).alias("until")
    )
    last_day = known.agg(F.max("day")).scalar()
    counted = steps.withColumn("last_day", last_day).where("listeners > 0 and day <= last_day")
    return counted.select("artist", F.explode(F.sequence("day", F.least("until", "last_day"))).alias("day"), "listeners")


def job_listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention of the folder's listeners."""
    return listener_retention(star.plays(tables.play_log(spark, data_dir)))


def job_monthly_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly listeners of the folder's artists, day by day."""
    return monthly_listeners(star.plays(tables.play_log(spark, data_dir)))


# DuckDB statements of the same results, over views named like the input tables.
JOB_LISTENER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week
  FROM play_log WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+') AND TRY_CAST(userId AS INTEGER) IS NOT NULL AND ts IS NOT NULL),
firsts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY ALL),
cohorts AS (SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY ALL),
weeks AS (
  SELECT c.*, CAST(unnest(generate_series(cohort_week, (SELECT max(week) FROM active), INTERVAL 7 DAY)) AS DATE) AS week FROM cohorts c)
SELECT w.cohort_week, CAST((w.week - w.cohort_week) // 7 AS INTEGER) AS weeks_later, w.cohort_size, count(a.user_id) AS listeners
FROM weeks w LEFT JOIN (SELECT * FROM active JOIN firsts USING (user_id)) a ON a.cohort_week = w.cohort_week AND a.week = w.week
GROUP BY ALL
"""

JOB_MONTHLY_LISTENERS_SQL = """
WITH heard AS (
  SELECT DISTINCT artist, TRY_CAST(userId AS INTEGER) AS user_id, CAST(epoch_ms(ts) AS DATE) AS day
  FROM play_log WHERE page = 'NextSong' AND artist IS NOT NULL AND ts IS NOT NULL
    AND regexp_full_match(userId, '[0-9]+') AND TRY_CAST(userId AS INTEGER) IS NOT NULL),
days AS (
  SELECT CAST(unnest(generate_series((SELECT min(day) FROM heard), (SELECT max(day) FROM heard), INTERVAL 1 DAY)) AS DATE) AS day)
SELECT h.artist, d.day, count(DISTINCT h.user_id) AS listeners
FROM days d JOIN heard h ON h.day <= d.day AND h.day > d.day - 28
GROUP BY ALL
"""
