"""Load activity-log and catalog rows into warehouse tables with each write semantic.

Every function runs its loads against a fresh warehouse below the session's checkpoint root
and returns the target table as stored, so the effect of the semantic (duplicates kept,
first or last write winning, dates replaced) is visible in the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import times
from encore.operators.ordering import last_per_key
from encore.plans import star
from encore.plans.serving import LINE_ORDER, typed_extract
from encore.plans.staging import csv_fields, dated_lines, warehouse_for
from encore.plans.star_queries import DIM_USERS_LATEST_SQL as _USERS_LATEST_SQL
from encore.sources import tables

DATE_IN_PATH = r"(\d{4}-\d{2}-\d{2})"


def file_date(column: str = "file_path") -> Column:
    """The ``YYYY-MM-DD`` carried in a file's name, as a date."""
    return F.regexp_extract(F.col(column), DATE_IN_PATH, 1).try_cast("date")


PLAY_LOG_TEMPLATE = "log_data/{yyyy}/{MM}/{ds}-events-*.json"


def plays_of(spark: SparkSession, data_dir: str, dates: list[str]) -> DataFrame:
    """The plays in the files of ``dates``, with ``ds``; the scan skips data of other dates."""
    return dated_lines(_plays(spark, data_dir), PLAY_LOG_TEMPLATE, dates)


def _plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.plays(tables.play_log(spark, data_dir))


def load_append(spark: SparkSession, data_dir: str, base: str = "2018-12-23", added: str = "2018-12-24") -> DataFrame:
    """Start a table with one file date's plays, then append the next date's plays twice."""
    cols = ["file_path", "ts", "sessionId", "itemInSession", "userId", "song"]
    wh = warehouse_for(spark, "load_append")
    wh.append(plays_of(spark, data_dir, [base]).select(*cols), "plays")
    batch = plays_of(spark, data_dir, [added]).select(*cols)
    wh.append(batch, "plays")
    wh.append(batch, "plays")
    return wh.table("plays")


def load_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a table with earlier rows, then replace it twice with the distinct artist rows."""
    catalog = tables.song_catalog(spark, data_dir)
    wh = warehouse_for(spark, "load_replace")
    earlier = catalog.select(
        "artist_id", F.concat(F.col("artist_name"), F.lit(" (earlier)")).alias("name"),
        F.col("artist_location").alias("location"),
    )
    wh.append(earlier, "artists")
    fresh = catalog.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location")
    ).distinct()
    wh.replace(fresh, "artists")
    wh.replace(fresh, "artists")
    return wh.table("artists")


def insert_ignore(spark: SparkSession, data_dir: str, split: str = "song_data/M") -> DataFrame:
    """Load songs in two batches by path, inserting only new song ids, then reload batch one.

    Within a batch the row of the smallest path wins; across batches the row already stored
    wins, so the result equals one load of all rows.
    """
    songs = tables.song_catalog(spark, data_dir).select(
        "file_path", "song_id", "title", "artist_id", "year", "duration"
    )
    cols = ["song_id", "title", "artist_id", "year", "duration"]
    first, second = songs.where(F.col("file_path") < split), songs.where(F.col("file_path") >= split)
    wh = warehouse_for(spark, "insert_ignore")
    wh.create_table("songs", "song_id string, title string, artist_id string, year int, duration double")
    for batch in (first, second, first):
        wh.insert_if_absent(batch, "songs", ["song_id"], ["file_path"], columns=cols)
    return wh.table("songs")


def upsert_columns(spark: SparkSession, data_dir: str, split_ts: int = 1546300800000) -> DataFrame:
    """Load users in two batches split at a time; a known user only gets the newer level."""
    plays = _plays(spark, data_dir)
    before = F.col("ts") < split_ts
    wh = warehouse_for(spark, "upsert_columns")
    for batch in (plays.where(before), plays.where(~before | F.col("ts").isNull())):
        rows, order = star.user_rows(batch, star.EVENT_ORDER)
        wh.upsert(rows, "users", ["user_id"], order, update=["level"], columns=star.USER_COLUMNS)
    return wh.table("users")


def upsert_rows(spark: SparkSession, data_dir: str, split: str = "2019-01-01") -> DataFrame:
    """Load listeners by (song, user) in two batches by file date; the last line replaces the row."""
    ext = typed_extract(csv_fields(spark, data_dir)).where(
        F.col("song").isNotNull() & F.col("user_id").isNotNull()
    )
    cols = ["song", "user_id", "first_name", "last_name"]
    rows = ext.select(*cols, *LINE_ORDER, file_date().alias("_file_date"))
    before = F.coalesce(F.col("_file_date") < F.lit(split).cast("date"), F.lit(False))
    wh = warehouse_for(spark, "upsert_rows")
    for batch in (rows.where(before), rows.where(~before)):
        wh.upsert(batch, "song_title", ["song", "user_id"], LINE_ORDER, columns=cols)
    return wh.table("song_title")


def dated_facts(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Facts per play and catalog match, for plays with the date of their file as ``ds``."""
    matched = star.match_catalog(plays, catalog, "exact")
    return matched.select(
        "ds",
        times.epoch_ms_to_second("ts").alias("start_time"),
        F.col("sessionId").alias("session_id"),
        star.user_id("userId").alias("user_id"),
        "song_id",
        "artist_id",
    )


def load_partition(spark: SparkSession, data_dir: str, dates: tuple[str, ...] = ("2018-12-24", "2018-12-24", "2018-12-25")) -> DataFrame:
    """Load facts one logical date at a time; reloading a date replaces just that date."""
    wh = warehouse_for(spark, "load_partition")
    for ds in dates:
        facts = dated_facts(plays_of(spark, data_dir, [ds]), tables.song_catalog(spark, data_dir))
        wh.replace_partitions(facts, "songplays", "ds", [ds])
    out = wh.table("songplays")
    return out.select("ds", "start_time", "session_id", "user_id", "song_id", "artist_id")


def write_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store plays bucketed by session and sorted by item, the last play in event order per key."""
    p = _plays(spark, data_dir)
    latest = last_per_key(p, ["sessionId", "itemInSession"], star.EVENT_ORDER, ["artist", "song", "length"])
    rows = latest.select(
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "artist",
        "song",
        "length",
    )
    wh = warehouse_for(spark, "write_keyed_table")
    wh.write_keyed(rows, "session_plays", ["session_id"], ["item_in_session"],
                   int(spark.conf.get("spark.sql.shuffle.partitions")))
    return wh.table("session_plays")


# DuckDB statements of the same results, over views named like the input tables.

UPSERT_COLUMNS_SQL = _USERS_LATEST_SQL

LOAD_PARTITION_SQL = """
SELECT CAST(regexp_extract(p.file_path, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS ds,
       epoch_ms(p.ts - p.ts % 1000) AS start_time, p.sessionId AS session_id,
       CASE WHEN regexp_full_match(p.userId, '[0-9]+') THEN TRY_CAST(p.userId AS INTEGER) END AS user_id,
       c.song_id, c.artist_id
FROM (SELECT * FROM play_log WHERE page = 'NextSong') p LEFT JOIN song_catalog c
  ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
WHERE regexp_extract(p.file_path, '(\\d{4}-\\d{2}-\\d{2})', 1) IN ('2018-12-24', '2018-12-25')
"""

WRITE_KEYED_TABLE_SQL = """
SELECT sessionId AS session_id, itemInSession AS item_in_session, artist, song, length
FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY
        ts DESC NULLS LAST, sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST, file_path DESC NULLS LAST,
        artist DESC NULLS LAST, auth DESC NULLS LAST, firstName DESC NULLS LAST, gender DESC NULLS LAST,
        lastName DESC NULLS LAST, length DESC NULLS LAST, level DESC NULLS LAST, location DESC NULLS LAST,
        method DESC NULLS LAST, page DESC NULLS LAST, registration DESC NULLS LAST, song DESC NULLS LAST,
        status DESC NULLS LAST, userAgent DESC NULLS LAST, userId DESC NULLS LAST) AS rn
      FROM play_log WHERE page = 'NextSong')
WHERE rn = 1
"""
