"""The star schema: one ``songplays`` fact and the ``users``, ``songs``, ``artists`` and
``time`` dimensions, in the variants a warehouse team needs.

Variants differ in how they treat duplicates and order: "first" dimensions keep one row per
key from the earliest row, "distinct" dimensions keep every distinct row (so keys may repeat),
and facts either look up one catalog match per play or left-join every match. Builders take
and return DataFrames; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from encore.functions import times
from encore.functions.ids import md5_play_id, values_key
from encore.functions.numbers import to_scale, user_id, whole_seconds
from encore.operators.ordering import dense_sequence, ends_per_key, first_and_last_per_key, first_per_key
from encore.sources.schemas import PLAY_LOG_COLUMNS

PLAY_PAGE = "NextSong"

# Event order: a total order over log rows, leading with time and position in the session.
EVENT_ORDER_KEYS = ["ts", "sessionId", "itemInSession", "file_path"]
EVENT_ORDER = EVENT_ORDER_KEYS + [c for c in PLAY_LOG_COLUMNS if c not in EVENT_ORDER_KEYS]

# Processing order of a file-at-a-time load: files in path order, records by time within.
FILE_ORDER_KEYS = ["file_path", "ts", "sessionId", "itemInSession"]
FILE_ORDER = FILE_ORDER_KEYS + [c for c in PLAY_LOG_COLUMNS if c not in FILE_ORDER_KEYS]

# What facts take from the log, and what finds the catalog song of a play.
FACT_SOURCES = ["ts", "userId", "level", "sessionId", "location", "userAgent"]
MATCH_SOURCES = ["itemInSession", "song", "artist", "length"]

FACT_COLUMNS = [
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
    "session_id", "location", "user_agent",
]


# -- log ---------------------------------------------------------------------------------------
def plays(log: DataFrame) -> DataFrame:
    """Play events: rows whose page is exactly ``NextSong``."""
    return log.where(F.col("page") == PLAY_PAGE)


def with_user_id(df: DataFrame) -> DataFrame:
    """Add ``user_id``: the textual ``userId`` as an int when it is only digits, else NULL."""
    return df.withColumn("user_id", user_id("userId"))


# -- songs and artists -------------------------------------------------------------------------
SONG_VALUES = ["title", "artist_id", "year", "duration"]
ARTIST_VALUES = ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]


def _song_columns(df: DataFrame) -> DataFrame:
    return df.select("song_id", "title", "artist_id", "year", to_scale("duration", 10, 4).alias("duration"))


def _artist_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        to_scale("artist_latitude", 10, 2).alias("latitude"),
        to_scale("artist_longitude", 10, 2).alias("longitude"),
    )


def songs_first(catalog: DataFrame) -> DataFrame:
    """One song per ``song_id`` from its first catalog file; duration as decimal(10,4)."""
    return _song_columns(first_per_key(catalog, ["song_id"], ["file_path"], SONG_VALUES))


def songs_distinct(catalog: DataFrame) -> DataFrame:
    """Every distinct song row of the catalog (compared raw), duration then as decimal(10,4)."""
    return _song_columns(catalog.select("song_id", *SONG_VALUES).distinct())


def artists_first(catalog: DataFrame) -> DataFrame:
    """One artist per ``artist_id`` from its first catalog file; coordinates as decimal(10,2)."""
    return _artist_columns(first_per_key(catalog, ["artist_id"], ["file_path"], ARTIST_VALUES))


def artists_distinct(catalog: DataFrame) -> DataFrame:
    """Every distinct artist row (compared raw); one id can carry several names or places."""
    return _artist_columns(catalog.select("artist_id", *ARTIST_VALUES).distinct())


def song_artist(catalog: DataFrame) -> DataFrame:
    """Songs joined to their artists, one row per song: each side from its first catalog file.

    The name is the artist's own (from the artist's first row), which differs from the song
    row's ``artist_name`` when the artist has two spellings.
    """
    songs = first_per_key(catalog, ["song_id"], ["file_path"], ["title", "duration", "artist_id"])
    artists = first_per_key(catalog, ["artist_id"], ["file_path"], ["artist_name", "artist_location"])
    return songs.join(artists, "artist_id", "inner").select(
        "song_id", "title", "duration", "artist_id", F.col("artist_name").alias("name")
    )


# -- users -------------------------------------------------------------------------------------
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]


def user_rows(play_rows: DataFrame, order: list[str]) -> tuple[DataFrame, list[str]]:
    """The rows of each known user that decide its first and last values in ``order``, and the names of
    the columns that hold this order."""
    places = [f"_p_{c}" for c in order]
    rows = with_user_id(play_rows).where(F.col("user_id").isNotNull()).select(
        "user_id",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        *[F.col(c).alias(p) for c, p in zip(order, places)],
    )
    return ends_per_key(rows, ["user_id"], places, USER_COLUMNS[1:]), places


def users_latest(play_rows: DataFrame, order: list[str] = EVENT_ORDER) -> DataFrame:
    """One row per user: name and gender of the first play in ``order``, level of the last."""
    rows, places = user_rows(play_rows, order)
    return first_and_last_per_key(rows, ["user_id"], places, ["first_name", "last_name", "gender"], ["level"])


def users_distinct(play_rows: DataFrame) -> DataFrame:
    """Every distinct user row of the plays; a user seen at two levels appears twice."""
    return (
        with_user_id(play_rows)
        .select(
            "user_id",
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


# -- time --------------------------------------------------------------------------------------
def time_millis(play_rows: DataFrame) -> DataFrame:
    """One row per distinct play millisecond, keyed by the raw epoch value; weekday Monday 0."""
    ts = play_rows.select("ts").distinct()
    t = times.epoch_ms_to_timestamp("ts")
    return ts.select(F.col("ts").alias("start_time"), *times.calendar_columns(t, "monday0"))


def time_seconds(play_rows: DataFrame) -> DataFrame:
    """One row per distinct play second; weekday Sunday 0."""
    seconds = play_rows.select(times.epoch_ms_to_second("ts").alias("start_time")).distinct()
    return time_parts(seconds)


def time_parts(df: DataFrame, column: str = "start_time") -> DataFrame:
    """Calendar parts of a second-resolution time column, one output row per input row."""
    t = F.col(column)
    return df.select(t.alias("start_time"), *times.calendar_columns(t, "sunday0"))


# -- catalog matching --------------------------------------------------------------------------
#: Rows that would gather in one task are spread over this many parts, or one per shuffle partition if those are more.
LEAST_SPREAD = 64
#: A key with more than this share of all rows is spread, so there are at most as many as its inverse.
FREQUENT_SHARE = 1 / 1000


def frequent_keys(rows: DataFrame, keys: list[Column]) -> list[int]:
    """Hashes of the keys that more than ``FREQUENT_SHARE`` of the rows have, from a sketch of all rows.

    The sketch has a fixed size. Rows with a NULL key part are not counted.
    """
    known = rows.select(*[k.alias(f"k{i}") for i, k in enumerate(keys)]).dropna()
    most = int(1 / FREQUENT_SHARE)
    top = F.call_function("approx_top_k", F.xxhash64(*known.columns), F.lit(most), F.lit(10 * most))
    found = known.agg(top.alias("top"), F.count(F.lit(1)).alias("rows")).first()
    return [t["item"] for t in found["top"] if t["count"] > FREQUENT_SHARE * found["rows"]]


#: Long texts that many plays have in common, by their names in the log and in facts.
SHARED_TEXTS = ["location", "userAgent", "user_agent"]
#: So many texts of a column are replaced by their numbers at most.
MOST_NUMBERED = 500


def with_short_texts(rows: DataFrame, shuffle: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``shuffle(rows)``, which moves much less data as the most common places and browsers are numbers meanwhile.

    ``shuffle`` must keep all columns that it gets, and may add others. Rare texts stay as they are. Finding
    the common ones reads these columns once more, at the call, for a sketch of fixed size.
    """
    columns = [c for c in SHARED_TEXTS if c in rows.columns]
    if not columns:
        return shuffle(rows)
    top = rows.agg(*[F.call_function("approx_top_k", F.col(c), F.lit(MOST_NUMBERED), F.lit(10 * MOST_NUMBERED)).alias(c) for c in columns]).first()
    common = {c: F.lit([t["item"] for t in top[c] or [] if t["item"] is not None] or [""]) for c in columns}
    numbers = {f"_n_{c}": F.array_position(common[c], F.col(c)).cast("int") for c in columns}
    short = rows.withColumns(numbers).withColumns({c: F.when(F.col(f"_n_{c}") == 0, F.col(c)) for c in columns})
    moved = shuffle(short)
    texts = {c: F.coalesce(c, F.get(common[c], F.col(f"_n_{c}") - 1)) for c in columns}
    return moved.withColumns(texts).drop(*numbers)


def left_join_keys(
    left: DataFrame, right: DataFrame, pairs: list[tuple[Column, str]], right_cols: list[str], spread_frequent: bool = False
) -> DataFrame:
    """Left-join on equal keys of equal types; NULL never matches.

    An extra join key keeps large groups of rows out of a single task of a shuffled join. It is a hash of
    the event for rows with a NULL key part and, with ``spread_frequent``, for rows with a frequent key,
    whose few rows on the right are repeated for every value. It is 0 for all others. With texts among the keys,
    one short key stands for all of them, so a shuffled join need not move them.

    Finding the frequent keys reads the key columns of ``left`` once more, at the call.
    """
    frequent = frequent_keys(left, [k for k, _ in pairs]) if spread_frequent else []
    parts = max(LEAST_SPREAD, int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cols = left.columns
    # Narrow columns only: hashing whole rows would make every query read every column.
    event = [c for c in ("ts", "sessionId", "itemInSession") if c in cols] or cols
    keys = [lk.alias(f"_k{i}") for i, (lk, _) in enumerate(pairs)]
    keyed = left.select("*", *keys)
    has_keys = F.lit(True)
    for i in range(len(pairs)):
        has_keys = has_keys & F.col(f"_k{i}").isNotNull()
    alone = has_keys
    every_part = F.lit(0)
    if frequent:
        alone = has_keys & ~F.xxhash64(*[f"_k{i}" for i in range(len(pairs))]).isin(frequent)
        is_frequent = F.xxhash64(*[rk for _, rk in pairs]).isin(frequent)
        every_part = F.explode(F.when(is_frequent, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0))))
    spread = F.when(alone, F.lit(0)).otherwise(F.pmod(F.xxhash64(*event), F.lit(parts)))
    keyed = keyed.withColumn("_kspread", spread.cast("int"))
    right = right.withColumn("_kspread", every_part)
    names = [(f"_k{i}", rk) for i, (_, rk) in enumerate(pairs)] + [("_kspread", "_kspread")]
    same = [(F.col(lk), F.col(rk)) for lk, rk in names]
    if any(keyed.schema[lk].dataType == StringType() for lk, _ in names):
        # Rows with a NULL key part get at most 8 bytes, which equal no key of 16 and do not gather in one task.
        unmatched = F.unhex(F.hex(F.xxhash64(*event)))
        same = [(F.coalesce(values_key(keyed, [lk for lk, _ in names]), unmatched), values_key(right, [rk for _, rk in names]))]
    renamed = right.select(*[rk.alias(f"_r{i}") for i, (_, rk) in enumerate(same)], *[F.col(c) for c in right_cols])

    def join(rows: DataFrame) -> DataFrame:
        rows = rows.withColumns({f"_l{i}": lk for i, (lk, _) in enumerate(same)})
        return rows.join(renamed, [rows[f"_l{i}"] == renamed[f"_r{i}"] for i in range(len(same))], "left")

    return with_short_texts(keyed, join).select(*cols, *right_cols)


def match_catalog(play_rows: DataFrame, catalog: DataFrame, duration: str = "exact") -> DataFrame:
    """Left-join plays to every catalog row with equal title, artist name and duration.

    ``duration`` is ``exact`` (equal doubles), ``stored_scale`` (the catalog's rounded to the 4
    decimals of the songs table) or ``whole_seconds`` (equal after dropping the fraction toward zero). Several matches multiply the play; none leaves NULLs. Adds
    ``song_id``, ``artist_id`` and ``catalog_file``.
    """
    if duration == "exact":
        left_len, right_len = F.col("length"), "duration"
        right = catalog
    elif duration == "stored_scale":
        left_len, right_len = F.col("length"), "_stored"
        right = catalog.withColumn("_stored", to_scale("duration", 10, 4).cast("double"))
    elif duration == "whole_seconds":
        left_len, right_len = whole_seconds("length"), "_whole"
        right = catalog.withColumn("_whole", whole_seconds("duration"))
    else:
        raise ValueError(f"unknown duration match {duration!r}")
    right = right.select("title", "artist_name", right_len, "song_id", "artist_id",
                         F.col("file_path").alias("catalog_file"))
    pairs = [(F.col("song"), "title"), (F.col("artist"), "artist_name"), (left_len, right_len)]
    return left_join_keys(play_rows, right, pairs, ["song_id", "artist_id", "catalog_file"], spread_frequent=True)


def lowest_song_per_match(catalog: DataFrame) -> DataFrame:
    """For each (title, artist name, duration): the smallest song id, with that song's artist id
    from the song's first catalog file. At most one row per match key."""
    lowest = catalog.groupBy("title", "artist_name", "duration").agg(F.min("song_id").alias("song_id"))
    artist_of = first_per_key(catalog, ["song_id"], ["file_path"], ["artist_id"])
    return lowest.join(artist_of, "song_id", "inner")


def lookup_song(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Give each play at most one catalog match, the smallest song id; never changes the row count."""
    keys = lowest_song_per_match(catalog)
    pairs = [(F.col("song"), "title"), (F.col("artist"), "artist_name"), (F.col("length"), "duration")]
    return left_join_keys(play_rows, keys, pairs, ["song_id", "artist_id"], spread_frequent=True)


def lookup_song_stored(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """One match per play against the loaded dimensions: title, the artist's first name, and
    the duration as stored at 4 decimals (rounded half away from zero); smallest song id wins."""
    songs = first_per_key(catalog, ["song_id"], ["file_path"], ["title", "artist_id", "duration"])
    artists = first_per_key(catalog, ["artist_id"], ["file_path"], ["artist_name"])
    stored = songs.join(artists, "artist_id", "inner").select(
        "song_id", "artist_id", "title", "artist_name",
        to_scale("duration", 10, 4).cast("double").alias("duration"),
    )
    keys = stored.groupBy("title", "artist_name", "duration").agg(F.min("song_id").alias("song_id"))
    keys = keys.join(stored.select("song_id", "artist_id"), "song_id", "inner")
    pairs = [(F.col("song"), "title"), (F.col("artist"), "artist_name"), (F.col("length"), "duration")]
    return left_join_keys(play_rows, keys, pairs, ["song_id", "artist_id"], spread_frequent=True)


# -- facts -------------------------------------------------------------------------------------
def fact_columns(df: DataFrame, songplay_id: Column, start_time: Column, extra: list[str] = ()) -> DataFrame:
    """The fact table's columns; ``user_id`` is taken as it is if the rows already have it."""
    return df.select(
        *extra,
        songplay_id.alias("songplay_id"),
        start_time.alias("start_time"),
        F.col("user_id") if "user_id" in df.columns else user_id("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def fact_hashed(play_rows: DataFrame, catalog: DataFrame, duration: str = "exact", extra: list[str] = ()) -> DataFrame:
    """One fact per play and catalog match: MD5 id of session and second, second-resolution time.

    ``extra`` names play columns carried in front of the fact columns (such as a load date).
    """
    matched = match_catalog(with_user_id(play_rows), catalog, duration)
    start = times.epoch_ms_to_second("ts")
    return fact_columns(matched, md5_play_id(F.col("sessionId"), start), start, extra)


def fact_staged(play_rows: DataFrame, catalog: DataFrame, start: int = 0) -> DataFrame:
    """One fact per play and catalog match, numbered densely from ``start`` in event order,
    then song id (NULL first); time kept as epoch milliseconds."""
    matched = match_catalog(play_rows, catalog, "exact")
    numbered = dense_sequence(matched, EVENT_ORDER + ["song_id"], "_id", start=start, spread=play_rows, keep=[*FACT_SOURCES, "song_id", "artist_id"])
    return fact_columns(numbered, F.col("_id"), F.col("ts"))


def fact_lookup(play_rows: DataFrame, catalog: DataFrame, order: list[str] = EVENT_ORDER, start: int = 1) -> DataFrame:
    """Exactly one fact per play, numbered densely from ``start`` in ``order``, matched against
    the stored dimensions (duration at 4 decimals); time kept as epoch milliseconds."""
    numbered = dense_sequence(play_rows, order, "_id", start=start, keep=FACT_SOURCES + MATCH_SOURCES)
    numbered = lookup_song_stored(numbered, catalog)
    return fact_columns(numbered, F.col("_id"), F.col("ts"))


def fact_default(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """The default fact: one row per play, the lowest matching song, MD5 id, second time."""
    matched = lookup_song(with_user_id(play_rows), catalog)
    start = times.epoch_ms_to_second("ts")
    return fact_columns(matched, md5_play_id(F.col("sessionId"), start), start)


def user_id_missing() -> Column:
    """True for rows whose textual user id does not parse as an int."""
    return user_id("userId").isNull()


# -- level history and duration rules ----------------------------------------------------------
def users_history(play_rows: DataFrame) -> DataFrame:
    """One row per listener and unbroken span at one level, with the span's first and last play.

    Spans are first found within each hour and then joined across hours, so an account with a
    large part of all plays is spread over many tasks.
    """
    hour = F.floor(F.col("ts") / 3_600_000)
    order = ["ts", "sessionId", "itemInSession", "file_path", "level"]
    known = with_user_id(play_rows).where(F.col("user_id").isNotNull()).select("user_id", hour.alias("hour"), *order)

    def runs(df: DataFrame, keys: list[str], by: list[str]) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(*by)
        turned = df.withColumn("_turn", (~F.col("level").eqNullSafe(F.lag("level").over(w)) | (F.row_number().over(w) == 1)).cast("int"))
        return turned.withColumn("span_no", F.sum("_turn").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))

    hourly = runs(known, ["user_id", "hour"], order).groupBy("user_id", "hour", F.col("span_no").alias("part"))
    hourly = hourly.agg(F.first("level").alias("level"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    spans = runs(hourly, ["user_id"], ["hour", "part"]).groupBy("user_id", "span_no")
    return spans.agg(F.first("level").alias("level"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def duration_rules(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each duration rule of ``match_catalog``: all plays, those with a match, and the fact rows.

    Plays and songs are counted per key before they are joined, so popular songs multiply nothing.
    """
    rules = ["exact", "stored_scale", "whole_seconds"]

    def keyed(df: DataFrame, title: str, artist: str, lengths: list[Column], count: str) -> DataFrame:
        options = F.array(*[F.struct(F.lit(r).alias("rule"), n.cast("double").alias("seconds")) for r, n in zip(rules, lengths)])
        rows = df.select(F.col(title).alias("title"), F.col(artist).alias("artist"), F.explode(options).alias("o"))
        return rows.groupBy("o.rule", "title", "artist", "o.seconds").agg(F.count(F.lit(1)).alias(count))

    length, duration = F.col("length"), F.col("duration")
    played = keyed(play_rows, "song", "artist", [length, length, whole_seconds(length)], "plays")
    songs = keyed(catalog, "title", "artist_name", [duration, to_scale(duration, 10, 4), whole_seconds(duration)], "songs")
    counted = played.join(songs, ["rule", "title", "artist", "seconds"], "left").groupBy("rule").agg(
        F.sum("plays").alias("plays"),
        F.sum(F.when(F.col("songs").isNotNull(), F.col("plays"))).alias("matched_plays"),
        F.sum(F.col("plays") * F.coalesce("songs", F.lit(1))).alias("fact_rows"),
    )
    all_rules = play_rows.sparkSession.createDataFrame([(r,) for r in rules], "rule string")
    return all_rules.join(counted, "rule", "left").fillna(0)
