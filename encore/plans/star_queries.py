"""Star-schema tables, catalog joins and column functions over the typed activity log and
song catalog in a data folder (``play_log.parquet``, ``song_catalog.parquet``).

Each function takes a session and the folder and returns a lazy DataFrame. The SQL constants
state the same results for DuckDB over views named like the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import times
from encore.functions.ids import md5_play_id
from encore.functions.numbers import to_scale, truncate_to_whole
from encore.operators.ordering import dense_sequence, position_in_order
from encore.plans import star
from encore.sources import tables
from encore.sources.schemas import PLAY_LOG_COLUMNS


def _plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.plays(tables.play_log(spark, data_dir))


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.song_catalog(spark, data_dir)


# Shared DuckDB fragments.
_USER_ID_SQL = "CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END"
_SECOND_SQL = "epoch_ms(ts - ts % 1000)"
_PLAYS_SQL = "(SELECT * FROM play_log WHERE page = 'NextSong')"


# -- dimensions --------------------------------------------------------------------------------
def dim_songs_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs, one row per song id from its first catalog file."""
    return star.songs_first(_catalog(spark, data_dir))


DIM_SONGS_FIRST_SQL = """
SELECT song_id, title, artist_id, year, CAST(CAST(duration AS VARCHAR) AS DECIMAL(10,4)) AS duration
FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path) AS rn FROM song_catalog)
WHERE rn = 1
"""


def dim_songs_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs as every distinct catalog song row."""
    return star.songs_distinct(_catalog(spark, data_dir))


DIM_SONGS_DISTINCT_SQL = """
SELECT song_id, title, artist_id, year, CAST(CAST(duration AS VARCHAR) AS DECIMAL(10,4)) AS duration
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)
"""


def dim_artists_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists, one row per artist id from its first catalog file."""
    return star.artists_first(_catalog(spark, data_dir))


DIM_ARTISTS_FIRST_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       CAST(CAST(artist_latitude AS VARCHAR) AS DECIMAL(10,2)) AS latitude,
       CAST(CAST(artist_longitude AS VARCHAR) AS DECIMAL(10,2)) AS longitude
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path) AS rn FROM song_catalog)
WHERE rn = 1
"""


def dim_artists_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists as every distinct catalog artist row."""
    return star.artists_distinct(_catalog(spark, data_dir))


DIM_ARTISTS_DISTINCT_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       CAST(CAST(artist_latitude AS VARCHAR) AS DECIMAL(10,2)) AS latitude,
       CAST(CAST(artist_longitude AS VARCHAR) AS DECIMAL(10,2)) AS longitude
FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog)
"""


def dim_users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, one per listener: first name and gender seen first, level seen last."""
    return star.users_latest(_plays(spark, data_dir))


_EVENT_ORDER_SQL = ", ".join(f'"{c}"' for c in star.EVENT_ORDER)
_EVENT_ORDER_DESC_SQL = ", ".join(f'"{c}" DESC NULLS LAST' for c in star.EVENT_ORDER)

DIM_USERS_LATEST_SQL = f"""
WITH p AS (SELECT *, {_USER_ID_SQL} AS user_id FROM {_PLAYS_SQL} WHERE {_USER_ID_SQL} IS NOT NULL),
f AS (SELECT user_id, firstName, lastName, gender,
             row_number() OVER (PARTITION BY user_id ORDER BY {_EVENT_ORDER_SQL.replace('",', '" NULLS FIRST,')} NULLS FIRST) AS rn FROM p),
l AS (SELECT user_id, level,
             row_number() OVER (PARTITION BY user_id ORDER BY {_EVENT_ORDER_DESC_SQL}) AS rn FROM p)
SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM f JOIN l ON f.user_id = l.user_id AND l.rn = 1 WHERE f.rn = 1
"""


def dim_users_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users as every distinct user row of the plays."""
    return star.users_distinct(_plays(spark, data_dir))


DIM_USERS_DISTINCT_SQL = f"""
SELECT DISTINCT {_USER_ID_SQL} AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM {_PLAYS_SQL}
"""


def dim_time_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time keyed by the raw play millisecond, weekday Monday 0."""
    return star.time_millis(_plays(spark, data_dir))


DIM_TIME_MILLIS_SQL = f"""
SELECT ts AS start_time, hour(t) AS hour, day(t) AS day, weekofyear(t) AS week, month(t) AS month,
       year(t) AS year, isodow(t) - 1 AS weekday
FROM (SELECT DISTINCT ts, epoch_ms(ts) AS t FROM {_PLAYS_SQL})
"""


def dim_time_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time keyed by the play second, weekday Sunday 0."""
    return star.time_seconds(_plays(spark, data_dir))


DIM_TIME_SECONDS_SQL = f"""
SELECT t AS start_time, hour(t) AS hour, day(t) AS day, weekofyear(t) AS week, month(t) AS month,
       year(t) AS year, dayofweek(t) AS weekday
FROM (SELECT DISTINCT {_SECOND_SQL} AS t FROM {_PLAYS_SQL})
"""


def dim_time_from_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time rows read back from the hashed fact, one per fact row."""
    return star.time_parts(fact_songplays_hashed(spark, data_dir))


# -- facts -------------------------------------------------------------------------------------
def fact_songplays_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact per play, serial id from 1 in event order, matched against stored dimensions."""
    return star.fact_lookup(_plays(spark, data_dir), _catalog(spark, data_dir))


def fact_songplays_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact per play and catalog match, identity id from 0, millisecond time."""
    return star.fact_staged(_plays(spark, data_dir), _catalog(spark, data_dir))


def fact_songplays_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact per play and catalog match, MD5 id of session and second."""
    return star.fact_hashed(_plays(spark, data_dir), _catalog(spark, data_dir))


_HASHED_SQL = f"""
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime({_SECOND_SQL.replace('ts', 'p.ts')}, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       {_SECOND_SQL.replace('ts', 'p.ts')} AS start_time,
       CASE WHEN regexp_full_match(p.userId, '[0-9]+') THEN TRY_CAST(p.userId AS INTEGER) END AS user_id,
       p.level, c.song_id, c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM {_PLAYS_SQL} p LEFT JOIN song_catalog c
  ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
"""
FACT_SONGPLAYS_HASHED_SQL = _HASHED_SQL

DIM_TIME_FROM_FACT_SQL = f"""
SELECT start_time, hour(start_time) AS hour, day(start_time) AS day, weekofyear(start_time) AS week,
       month(start_time) AS month, year(start_time) AS year, dayofweek(start_time) AS weekday
FROM ({_HASHED_SQL})
"""


def songplays_flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default fact: one row per play, lowest matching song, MD5 id, second time."""
    return star.fact_default(_plays(spark, data_dir), _catalog(spark, data_dir))


_LOWEST_SONG_SQL = """
(SELECT k.title, k.artist_name, k.duration, k.song_id, a.artist_id
 FROM (SELECT title, artist_name, duration, min(song_id) AS song_id FROM song_catalog GROUP BY ALL) k
 JOIN (SELECT song_id, artist_id FROM (SELECT song_id, artist_id,
         row_number() OVER (PARTITION BY song_id ORDER BY file_path) AS rn FROM song_catalog) WHERE rn = 1) a
   ON k.song_id = a.song_id)
"""

SONGPLAYS_FLAGSHIP_SQL = f"""
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(epoch_ms(p.ts - p.ts % 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       epoch_ms(p.ts - p.ts % 1000) AS start_time,
       CASE WHEN regexp_full_match(p.userId, '[0-9]+') THEN TRY_CAST(p.userId AS INTEGER) END AS user_id,
       p.level, m.song_id, m.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM {_PLAYS_SQL} p LEFT JOIN {_LOWEST_SONG_SQL} m
  ON p.song = m.title AND p.artist = m.artist_name AND p.length = m.duration
"""


# -- joins -------------------------------------------------------------------------------------
def join_song_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs joined to artists, each from its first catalog file."""
    return star.song_artist(_catalog(spark, data_dir))


JOIN_SONG_ARTIST_SQL = """
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path) rn FROM song_catalog) WHERE rn = 1),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path) rn FROM song_catalog) WHERE rn = 1)
SELECT s.song_id, s.title, s.duration, s.artist_id, a.artist_name AS name FROM s JOIN a ON s.artist_id = a.artist_id
"""


def lookup_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most one catalog match per play, the smallest song id; play count unchanged."""
    matched = star.lookup_song(_plays(spark, data_dir), _catalog(spark, data_dir))
    return matched.select("file_path", "ts", "sessionId", "itemInSession", "song_id", "artist_id")


LOOKUP_FIRST_MATCH_SQL = f"""
SELECT p.file_path, p.ts, p.sessionId, p.itemInSession, m.song_id, m.artist_id
FROM {_PLAYS_SQL} p LEFT JOIN {_LOWEST_SONG_SQL} m
  ON p.song = m.title AND p.artist = m.artist_name AND p.length = m.duration
"""


def left_join_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play with every exactly matching catalog row."""
    matched = star.match_catalog(_plays(spark, data_dir), _catalog(spark, data_dir), "exact")
    return matched.select("file_path", "ts", "sessionId", "itemInSession", "song_id", "artist_id", "catalog_file")


LEFT_JOIN_CATALOG_SQL = f"""
SELECT p.file_path, p.ts, p.sessionId, p.itemInSession, c.song_id, c.artist_id, c.file_path AS catalog_file
FROM {_PLAYS_SQL} p LEFT JOIN song_catalog c
  ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
"""


def left_join_whole_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play with every catalog row whose duration agrees in whole seconds."""
    matched = star.match_catalog(_plays(spark, data_dir), _catalog(spark, data_dir), "whole_seconds")
    return matched.select("file_path", "ts", "sessionId", "itemInSession", "song_id", "artist_id", "catalog_file")


LEFT_JOIN_WHOLE_SECONDS_SQL = f"""
SELECT p.file_path, p.ts, p.sessionId, p.itemInSession, c.song_id, c.artist_id, c.file_path AS catalog_file
FROM {_PLAYS_SQL} p LEFT JOIN song_catalog c
  ON p.song = c.title AND p.artist = c.artist_name AND trunc(p.length) = trunc(c.duration)
"""


# -- rows, filters, projections ----------------------------------------------------------------
def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity log with each distinct whole row once.

    Equal rows are brought together first. Few rows repeat, so a task that removed repeats while it reads
    would hold its whole part of the log.
    """
    return tables.play_log(spark, data_dir).select(*PLAY_LOG_COLUMNS).repartition(*PLAY_LOG_COLUMNS).distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM play_log"


def filter_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play events of the activity log, all columns."""
    return _plays(spark, data_dir).select(*PLAY_LOG_COLUMNS)


FILTER_PLAYS_SQL = "SELECT * FROM play_log WHERE page = 'NextSong'"


def filter_key_equals(spark: SparkSession, data_dir: str, user: str = "1", level: str = "paid",
                      page: str = "NextSong") -> DataFrame:
    """Log rows whose user, level and page equal bound values."""
    log = tables.play_log(spark, data_dir)
    cond = (F.col("userId") == F.lit(user)) & (F.col("level") == F.lit(level)) & (F.col("page") == F.lit(page))
    return log.where(cond).select(*PLAY_LOG_COLUMNS)


FILTER_KEY_EQUALS_SQL = "SELECT * FROM play_log WHERE userId = '1' AND level = 'paid' AND page = 'NextSong'"


def filter_is_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows whose first name is NULL."""
    log = tables.play_log(spark, data_dir)
    return log.where(F.col("firstName").isNull()).select(
        "file_path", "ts", "sessionId", "itemInSession", "auth", "page", "userId"
    )


FILTER_IS_NULL_SQL = "SELECT file_path, ts, sessionId, itemInSession, auth, page, userId FROM play_log WHERE firstName IS NULL"


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log columns renamed to the warehouse's snake_case names."""
    log = tables.play_log(spark, data_dir)
    return log.select(
        "file_path",
        F.col("itemInSession").alias("item_in_session"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("sessionId").alias("session_id"),
        F.col("userAgent").alias("user_agent"),
        F.col("userId").alias("user_id"),
        "level",
        "page",
    )


PROJECT_RENAME_SQL = """
SELECT file_path, itemInSession AS item_in_session, firstName AS first_name, lastName AS last_name,
       sessionId AS session_id, userAgent AS user_agent, userId AS user_id, level, page FROM play_log
"""


def project_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """The play second as a computed column beside every log column."""
    p = _plays(spark, data_dir)
    return p.select(times.epoch_ms_to_second("ts").alias("start_time"), *PLAY_LOG_COLUMNS)


PROJECT_DERIVED_SQL = f"SELECT {_SECOND_SQL} AS start_time, * FROM {_PLAYS_SQL}"


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each input table."""
    names = ["play_log", "song_catalog", "log_lines", "csv_lines", "catalog_files"]
    counts = [
        tables.read_table(spark, data_dir, n).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("table_name"), "rows"
        )
        for n in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


COUNT_ROWS_SQL = """
SELECT 'play_log' AS table_name, count(*) AS rows FROM play_log UNION ALL
SELECT 'song_catalog', count(*) FROM song_catalog UNION ALL
SELECT 'log_lines', count(*) FROM log_lines UNION ALL
SELECT 'csv_lines', count(*) FROM csv_lines UNION ALL
SELECT 'catalog_files', count(*) FROM catalog_files
"""


def count_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, plays without a user and logged-out events, in one pass."""
    log = tables.play_log(spark, data_dir)
    is_play = F.col("page") == star.PLAY_PAGE
    return log.agg(
        F.count_if(is_play).alias("plays"),
        F.count_if(is_play & star.user_id_missing()).alias("plays_without_user"),
        F.count_if(F.col("auth") == "Logged Out").alias("logged_out"),
    )


COUNT_WHERE_SQL = f"""
SELECT count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(*) FILTER (WHERE page = 'NextSong' AND ({_USER_ID_SQL}) IS NULL) AS plays_without_user,
       count(*) FILTER (WHERE auth = 'Logged Out') AS logged_out
FROM play_log
"""


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` plays in event order with their positions; a repeatable preview."""
    first = _plays(spark, data_dir).select(*PLAY_LOG_COLUMNS).orderBy(*star.EVENT_ORDER).limit(n)
    return position_in_order(first, star.EVENT_ORDER)


PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_EVENT_ORDER_SQL.replace('",', '" NULLS FIRST,')} NULLS FIRST) AS INTEGER) AS position, *
FROM (SELECT * FROM {_PLAYS_SQL} ORDER BY {_EVENT_ORDER_SQL.replace('",', '" NULLS FIRST,')} NULLS FIRST LIMIT 5)
"""


def clustering_order(spark: SparkSession, data_dir: str, user: str = "1") -> DataFrame:
    """One session's plays in ascending item order: the smallest session of ``user``."""
    p = _plays(spark, data_dir)
    session = p.where(F.col("userId") == user).agg(F.min("sessionId").alias("sessionId"))
    rows = p.join(session, "sessionId", "left_semi").select(
        "itemInSession", "artist", "song", "length", "ts", "file_path"
    )
    order = ["itemInSession", "ts", "file_path", "artist", "song", "length"]
    numbered = dense_sequence(rows, order, "position")
    return numbered.select(F.col("position").cast("int"), "itemInSession", "artist", "song", "length")


CLUSTERING_ORDER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY itemInSession, ts, file_path) AS INTEGER) AS position,
       itemInSession, artist, song, length
FROM {_PLAYS_SQL} WHERE sessionId = (SELECT min(sessionId) FROM {_PLAYS_SQL} WHERE userId = '1')
"""


# -- column functions --------------------------------------------------------------------------
def epoch_ms_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct play ts with its millisecond UTC timestamp."""
    ts = _plays(spark, data_dir).select("ts").distinct()
    return ts.select("ts", times.epoch_ms_to_timestamp("ts").alias("start_time"))


EPOCH_MS_TO_TIMESTAMP_SQL = f"SELECT DISTINCT ts, epoch_ms(ts) AS start_time FROM {_PLAYS_SQL}"


def epoch_ms_to_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct play ts with its UTC timestamp cut to the second."""
    ts = _plays(spark, data_dir).select("ts").distinct()
    return ts.select("ts", times.epoch_ms_to_second("ts").alias("start_time"))


EPOCH_MS_TO_SECOND_SQL = f"SELECT DISTINCT ts, {_SECOND_SQL} AS start_time FROM {_PLAYS_SQL}"


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, day, month and calendar year of each distinct play second."""
    seconds = _plays(spark, data_dir).select(times.epoch_ms_to_second("ts").alias("t")).distinct()
    t = F.col("t")
    return seconds.select(
        t.alias("start_time"), times.hour(t).alias("hour"), times.day(t).alias("day"),
        times.month(t).alias("month"), times.year(t).alias("year"),
    )


CALENDAR_PARTS_SQL = f"""
SELECT t AS start_time, hour(t) AS hour, day(t) AS day, month(t) AS month, year(t) AS year
FROM (SELECT DISTINCT {_SECOND_SQL} AS t FROM {_PLAYS_SQL})
"""


def _play_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plays(spark, data_dir).select(times.event_date("ts").alias("event_date")).distinct()


def iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO 8601 week of each distinct play date."""
    d = _play_dates(spark, data_dir)
    return d.select("event_date", times.iso_week(F.col("event_date")).alias("week"))


ISO_WEEK_SQL = f"SELECT d AS event_date, weekofyear(d) AS week FROM (SELECT DISTINCT CAST(epoch_ms(ts) AS DATE) d FROM {_PLAYS_SQL})"


def weekday_monday0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of week of each distinct play date, Monday 0."""
    d = _play_dates(spark, data_dir)
    return d.select("event_date", times.weekday_monday0(F.col("event_date")).alias("weekday"))


WEEKDAY_MONDAY0_SQL = f"SELECT d AS event_date, isodow(d) - 1 AS weekday FROM (SELECT DISTINCT CAST(epoch_ms(ts) AS DATE) d FROM {_PLAYS_SQL})"


def weekday_sunday0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of week of each distinct play date, Sunday 0."""
    d = _play_dates(spark, data_dir)
    return d.select("event_date", times.weekday_sunday0(F.col("event_date")).alias("weekday"))


WEEKDAY_SUNDAY0_SQL = f"SELECT d AS event_date, dayofweek(d) AS weekday FROM (SELECT DISTINCT CAST(epoch_ms(ts) AS DATE) d FROM {_PLAYS_SQL})"


def decimal_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog numbers at the target scales: 4 and 2 decimals rounded, whole seconds truncated."""
    c = _catalog(spark, data_dir)
    return c.select(
        "file_path",
        to_scale("duration", 10, 4).alias("duration_4"),
        to_scale("artist_latitude", 10, 2).alias("latitude_2"),
        to_scale("artist_longitude", 10, 2).alias("longitude_2"),
        truncate_to_whole("duration", 18).alias("duration_0"),
    )


DECIMAL_SCALE_SQL = """
SELECT file_path, CAST(CAST(duration AS VARCHAR) AS DECIMAL(10,4)) AS duration_4,
       CAST(CAST(artist_latitude AS VARCHAR) AS DECIMAL(10,2)) AS latitude_2,
       CAST(CAST(artist_longitude AS VARCHAR) AS DECIMAL(10,2)) AS longitude_2,
       CAST(trunc(duration) AS DECIMAL(18,0)) AS duration_0
FROM song_catalog
"""


def surrogate_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play numbered densely from 1 in event order."""
    p = _plays(spark, data_dir).select(*PLAY_LOG_COLUMNS)
    numbered = dense_sequence(p, star.EVENT_ORDER, "songplay_id")
    return numbered.select("songplay_id", "ts", "sessionId", "itemInSession", "file_path", "userId")


SURROGATE_SEQUENCE_SQL = f"""
SELECT row_number() OVER (ORDER BY {_EVENT_ORDER_SQL.replace('",', '" NULLS FIRST,')} NULLS FIRST) AS songplay_id,
       ts, sessionId, itemInSession, file_path, userId
FROM {_PLAYS_SQL}
"""


def surrogate_md5(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 id of session and play second for each distinct (session, ts) of plays."""
    pairs = _plays(spark, data_dir).select("sessionId", "ts").distinct()
    return pairs.select(
        F.col("sessionId").alias("session_id"),
        "ts",
        md5_play_id(F.col("sessionId"), times.epoch_ms_to_second("ts")).alias("songplay_id"),
    )


SURROGATE_MD5_SQL = f"""
SELECT sessionId AS session_id, ts,
       md5(CAST(sessionId AS VARCHAR) || strftime({_SECOND_SQL}, '%Y-%m-%d %H:%M:%S')) AS songplay_id
FROM (SELECT DISTINCT sessionId, ts FROM {_PLAYS_SQL})
"""


def _asc(cols: list[str]) -> str:
    return ", ".join(f'p."{c}" ASC NULLS FIRST' for c in cols)


_STORED_MATCH_SQL = """
(WITH s AS (SELECT song_id, title, artist_id,
                   CAST(CAST(CAST(duration AS VARCHAR) AS DECIMAL(10,4)) AS DOUBLE) AS duration
            FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path) AS rn FROM song_catalog) WHERE rn = 1),
      a AS (SELECT artist_id, artist_name
            FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path) AS rn FROM song_catalog) WHERE rn = 1),
      st AS (SELECT s.song_id, s.title, s.artist_id, s.duration, a.artist_name FROM s JOIN a ON s.artist_id = a.artist_id),
      k AS (SELECT title, artist_name, duration, min(song_id) AS song_id FROM st GROUP BY ALL)
 SELECT k.title, k.artist_name, k.duration, k.song_id, st.artist_id FROM k JOIN st ON k.song_id = st.song_id)
"""

FACT_SONGPLAYS_LOOKUP_SQL = f"""
SELECT row_number() OVER (ORDER BY {_asc(star.EVENT_ORDER)}) AS songplay_id, p.ts AS start_time,
       CASE WHEN regexp_full_match(p.userId, '[0-9]+') THEN TRY_CAST(p.userId AS INTEGER) END AS user_id,
       p.level, m.song_id, m.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM {_PLAYS_SQL} p LEFT JOIN {_STORED_MATCH_SQL} m
  ON p.song = m.title AND p.artist = m.artist_name AND p.length = m.duration
"""

FACT_SONGPLAYS_STAGED_SQL = f"""
SELECT row_number() OVER (ORDER BY {_asc(star.EVENT_ORDER)}, c.song_id ASC NULLS FIRST) - 1 AS songplay_id,
       p.ts AS start_time,
       CASE WHEN regexp_full_match(p.userId, '[0-9]+') THEN TRY_CAST(p.userId AS INTEGER) END AS user_id,
       p.level, c.song_id, c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM {_PLAYS_SQL} p LEFT JOIN song_catalog c
  ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
"""


def dim_users_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with history: one row per listener and span at one level."""
    return star.users_history(_plays(spark, data_dir))


DIM_USERS_HISTORY_SQL = f"""
WITH p AS (SELECT *, {_USER_ID_SQL} AS user_id FROM {_PLAYS_SQL} WHERE {_USER_ID_SQL} IS NOT NULL),
t AS (SELECT *, CASE WHEN level IS NOT DISTINCT FROM lag(level) OVER w AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS turn
      FROM p WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, file_path, level)),
s AS (SELECT *, sum(turn) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, file_path, level
                                ROWS UNBOUNDED PRECEDING) AS span_no FROM t)
SELECT user_id, CAST(span_no AS INTEGER) AS span_no, any_value(level) AS level, min(ts) AS first_ts, max(ts) AS last_ts
FROM s GROUP BY user_id, span_no
"""


def duration_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many plays find a catalog song under each duration rule."""
    return star.duration_rules(_plays(spark, data_dir), tables.song_catalog(spark, data_dir))


DURATION_RULE_REPORT_SQL = f"""
WITH p AS (SELECT *, row_number() OVER () AS play FROM {_PLAYS_SQL}),
r AS (SELECT unnest(['exact', 'stored_scale', 'whole_seconds']) AS rule),
m AS (SELECT rule, play, count(c.song_id) AS songs FROM r CROSS JOIN p LEFT JOIN song_catalog c
      ON c.title = p.song AND c.artist_name = p.artist AND CASE rule
         WHEN 'exact' THEN c.duration = p.length
         WHEN 'stored_scale' THEN CAST(CAST(CAST(c.duration AS VARCHAR) AS DECIMAL(10,4)) AS DOUBLE) = p.length
         ELSE trunc(c.duration) = trunc(p.length) END
      GROUP BY rule, play)
SELECT rule, count(*) AS plays, count(*) FILTER (songs > 0) AS matched_plays, CAST(sum(greatest(songs, 1)) AS BIGINT) AS fact_rows
FROM m GROUP BY rule
"""
