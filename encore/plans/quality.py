"""Quality checks over the inputs and the star, and the table lifecycle of the warehouse.

Checks are declared as (name, query, expected value) and evaluated together. A failing check
never stops the others: the report is written first, then one error names every failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.numbers import user_id
from encore.functions.times import epoch_ms_to_second
from encore.operators.loads import Warehouse
from encore.operators.quality import (
    Check,
    ConformanceError,
    DataQualityError,
    Tally,
    assert_conforms,
    null_counts,
    repeated_keys,
    rule_violations,
    run_checks as evaluate_checks,
)
from encore.plans import star
from encore.plans.staging import warehouse_for
from encore.sources import tables

STAR_TABLES = ["songplays", "users", "songs", "artists", "time"]


def checked_report(wh: Warehouse, checks: list[Check], report_table: str = "quality_report") -> DataFrame:
    """Evaluate the checks, store the report as a table, then raise if any failed.

    ``DataQualityError.report`` carries the stored report so a caller can show it.
    """
    wh.replace(evaluate_checks(wh.spark, checks), report_table)
    report = wh.table(report_table)
    failed = [r["check_name"] for r in report.where(~F.col("passed")).select("check_name").collect()]
    if failed:
        err = DataQualityError(failed)
        err.report = report
        raise err
    return report


def report_of(run) -> DataFrame:
    """Run a checked job and return its report whether or not the checks passed."""
    try:
        return run()
    except DataQualityError as err:
        return err.report


# -- checks over the inputs --------------------------------------------------------------------
def input_checks(spark: SparkSession, data_dir: str) -> list[Check]:
    """Plays without a user, catalog rows without a song id, users with conflicting rows."""
    plays = star.plays(tables.play_log(spark, data_dir)).withColumn("user_id", user_id("userId"))
    catalog = tables.song_catalog(spark, data_dir)
    user_rows = plays.select("user_id", "firstName", "lastName", "gender", "level").distinct()
    return [
        Check("plays_user_null", lambda s: plays.agg(F.count_if(F.col("user_id").isNull())), 0),
        Check("songs_song_id_null", lambda s: catalog.agg(F.count_if(F.col("song_id").isNull())), 0),
        Check(
            "users_repeated_key",
            lambda s: repeated_keys(user_rows, "user_id", "users").agg(F.count(F.lit(1))),
            0,
        ),
    ]


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared input checks; the report shows every check, failed ones included."""
    wh = warehouse_for(spark, "run_checks")
    return report_of(lambda: checked_report(wh, input_checks(spark, data_dir)))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every catalog column, in one pass."""
    return null_counts(tables.song_catalog(spark, data_dir))


CHECK_NOT_NULL_SQL = """
SELECT column_name, nulls, nulls = 0 AS passed FROM (
  UNPIVOT (SELECT count(*) - count(file_path) AS file_path, count(*) - count(num_songs) AS num_songs,
                  count(*) - count(artist_id) AS artist_id, count(*) - count(artist_latitude) AS artist_latitude,
                  count(*) - count(artist_longitude) AS artist_longitude, count(*) - count(artist_location) AS artist_location,
                  count(*) - count(artist_name) AS artist_name, count(*) - count(song_id) AS song_id,
                  count(*) - count(title) AS title, count(*) - count(duration) AS duration, count(*) - count(year) AS year
           FROM song_catalog)
  ON COLUMNS(*) INTO NAME column_name VALUE nulls)
"""


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys held by more than one row of the dimensions built as distinct rows."""
    catalog = tables.song_catalog(spark, data_dir)
    plays = star.plays(tables.play_log(spark, data_dir))
    songs = catalog.select("song_id", "title", "artist_id", "year", "duration").distinct()
    artists = catalog.select(
        "artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"
    ).distinct()
    users = plays.select("userId", "firstName", "lastName", "gender", "level").distinct()
    return (
        repeated_keys(songs, "song_id", "songs")
        .unionByName(repeated_keys(artists, "artist_id", "artists"))
        .unionByName(repeated_keys(users, "userId", "users"))
    )


CHECK_UNIQUE_KEY_SQL = """
SELECT 'songs' AS table_name, song_id AS key_value, count(*) AS rows
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)
WHERE song_id IS NOT NULL GROUP BY song_id HAVING count(*) > 1
UNION ALL
SELECT 'artists', artist_id, count(*)
FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog)
WHERE artist_id IS NOT NULL GROUP BY artist_id HAVING count(*) > 1
UNION ALL
SELECT 'users', userId, count(*)
FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM play_log WHERE page = 'NextSong')
WHERE userId IS NOT NULL GROUP BY userId HAVING count(*) > 1
"""


# -- the default star and its report -----------------------------------------------------------
def build_default_star(wh: Warehouse, log: DataFrame, catalog: DataFrame) -> Tally:
    """Write the default star: facts one per play, users latest, songs and artists first, time
    per second. Returns the number of facts (``rows``) and of those without a user (``no_user``)."""
    play_rows = star.plays(log)
    facts = Tally(rows=F.count(F.lit(1)), no_user=F.count_if(F.col("user_id").isNull()))
    wh.replace(facts.through(star.fact_default(play_rows, catalog)), "songplays")
    wh.replace(star.users_latest(play_rows), "users")
    wh.replace(star.songs_first(catalog), "songs")
    wh.replace(star.artists_first(catalog), "artists")
    wh.replace(star.time_seconds(play_rows), "time")
    return facts


def star_checks(wh: Warehouse, log: DataFrame, loaded: Tally) -> list[Check]:
    """Completeness, uniqueness and consistency of the default star's keys; ``loaded`` is what its load counted."""
    facts = wh.table("songplays")

    def repeated(table: str, key: str):
        return lambda s: repeated_keys(wh.table(table), key, table).agg(F.count(F.lit(1)))

    return [
        loaded.check("fact_user_null", "no_user", 0),
        Check("fact_rows_minus_plays", lambda s: star.plays(log).agg(F.lit(loaded["rows"]) - F.count(F.lit(1))), 0),
        Check("users_repeated", repeated("users", "user_id"), 0),
        Check("songs_repeated", repeated("songs", "song_id"), 0),
        Check("artists_repeated", repeated("artists", "artist_id"), 0),
        Check(
            "fact_time_missing",
            lambda s: facts.join(wh.table("time"), "start_time", "left_anti").agg(F.count(F.lit(1))),
            0,
        ),
    ]


def star_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default star and report whether its keys are complete, unique and consistent."""
    log, catalog = tables.play_log(spark, data_dir), tables.song_catalog(spark, data_dir)
    wh = warehouse_for(spark, "star_quality_report")
    loaded = build_default_star(wh, log, catalog)
    return report_of(lambda: checked_report(wh, star_checks(wh, log, loaded)))


# -- conformance -------------------------------------------------------------------------------
MAX_TEXT = 256


def fact_rules() -> list[tuple[str, "F.Column"]]:
    """Rules a play must meet to load into the fact table."""
    rules = [("user_id_null", user_id("userId").isNull()), ("ts_null", F.col("ts").isNull())]
    for c in ["level", "location", "userAgent", "song", "artist"]:
        rules.append((f"too_long:{c}", F.char_length(F.col(c)) > MAX_TEXT))
    return rules


def play_violations(log: DataFrame) -> DataFrame:
    """One row per play and broken rule."""
    return rule_violations(
        star.plays(log), ["file_path", "ts", "sessionId", "itemInSession"], fact_rules()
    )


def conformed_load(wh: Warehouse, log: DataFrame, catalog: DataFrame) -> None:
    """Load the default fact only if every play meets the rules; otherwise write nothing."""
    assert_conforms(play_violations(log))
    wh.replace(star.fact_default(star.plays(log), catalog), "songplays")


def conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every play that breaks the fact table's rules; such rows fail the load."""
    log, catalog = tables.play_log(spark, data_dir), tables.song_catalog(spark, data_dir)
    wh = warehouse_for(spark, "conform")
    try:
        conformed_load(wh, log, catalog)
    except ConformanceError:
        pass
    return play_violations(log)


CONFORM_SQL = """
WITH p AS (SELECT * FROM play_log WHERE page = 'NextSong')
SELECT file_path, ts, sessionId, itemInSession, rule FROM (
  SELECT *, 'user_id_null' AS rule FROM p WHERE NOT coalesce(regexp_full_match(userId, '[0-9]+'), false) OR TRY_CAST(userId AS INTEGER) IS NULL
  UNION ALL SELECT *, 'ts_null' FROM p WHERE ts IS NULL
  UNION ALL SELECT *, 'too_long:level' FROM p WHERE length(level) > 256
  UNION ALL SELECT *, 'too_long:location' FROM p WHERE length(location) > 256
  UNION ALL SELECT *, 'too_long:userAgent' FROM p WHERE length(userAgent) > 256
  UNION ALL SELECT *, 'too_long:song' FROM p WHERE length(song) > 256
  UNION ALL SELECT *, 'too_long:artist' FROM p WHERE length(artist) > 256)
"""


# -- lifecycle ---------------------------------------------------------------------------------
def table_sizes(wh: Warehouse, names: list[str]) -> DataFrame:
    """One row per table: ``table_name`` and ``rows``."""
    parts = [wh.table(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reset_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the default star, drop and recreate the namespace, and report each table's rows
    before the reset and whether it still exists after (it must not)."""
    log, catalog = tables.play_log(spark, data_dir), tables.song_catalog(spark, data_dir)
    wh = warehouse_for(spark, "reset_namespace")
    build_default_star(wh, log, catalog)
    sizes = [(r["table_name"], r["rows"]) for r in table_sizes(wh, STAR_TABLES).collect()]
    wh.reset()
    remaining = set(wh.tables())
    return spark.createDataFrame(
        [(n, rows, n in remaining) for n, rows in sizes],
        "table_name string, rows_before bigint, exists_after boolean",
    )


def drop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the default star, drop the declared star tables, and report what was dropped."""
    log, catalog = tables.play_log(spark, data_dir), tables.song_catalog(spark, data_dir)
    wh = warehouse_for(spark, "drop_tables")
    build_default_star(wh, log, catalog)
    sizes = [(r["table_name"], r["rows"]) for r in table_sizes(wh, STAR_TABLES).collect()]
    wh.drop(STAR_TABLES)
    remaining = set(wh.tables())
    return spark.createDataFrame(
        [(n, rows, n in remaining) for n, rows in sizes],
        "table_name string, rows_before bigint, exists_after boolean",
    )
