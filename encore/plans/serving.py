"""Query-shaped tables built from the CSV activity log, and the lookups they serve.

The event extract is the CSV log's data lines, split, restricted to lines with an artist and
cut to eleven fields. Each serving table answers one question and is keyed for it: a partition
key that a lookup fixes and a clustering key that orders the answer. A repeated key keeps the
line last in (file_path, line_no) order, as a key-value store does when later writes replace
earlier ones. Tables are stored bucketed on the partition key and sorted by the full key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.numbers import digits_to_int, text_to_double
from encore.operators.loads import Warehouse
from encore.operators.ordering import dense_sequence, last_per_key
from encore.plans.staging import csv_fields, warehouse_for
from encore.sources.schemas import EXTRACT_COLUMNS

LINE_ORDER = ["file_path", "line_no"]


def _buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def extract_fields(fields: DataFrame) -> DataFrame:
    """Lines with an artist, cut to the extract's eleven text fields (with file_path, line_no)."""
    return fields.where(F.col("artist").isNotNull()).select(*LINE_ORDER, *EXTRACT_COLUMNS)


def typed_extract(fields: DataFrame) -> DataFrame:
    """The extract with ids as ints when only digits and the length as a double, snake_case names."""
    ext = extract_fields(fields)
    return ext.select(
        *LINE_ORDER,
        digits_to_int("userId").alias("user_id"),
        digits_to_int("sessionId").alias("session_id"),
        digits_to_int("itemInSession").alias("item_in_session"),
        "artist",
        "song",
        text_to_double("length").alias("length"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        "location",
    )


def _latest_per_key(ext: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    known = ext
    for k in key:
        known = known.where(F.col(k).isNotNull())
    return last_per_key(known, key, LINE_ORDER, values)


def session_items(ext: DataFrame) -> DataFrame:
    """``session_item_hist``: what played at each (session, item) position."""
    t = _latest_per_key(ext, ["session_id", "item_in_session"], ["user_id", "artist", "song", "length"])
    return t.select("session_id", "item_in_session", "user_id", "artist", "song",
                    F.col("length").cast("float").alias("length"))


def user_sessions(ext: DataFrame) -> DataFrame:
    """``user_session_hist``: a user's plays in one session, by item position."""
    t = _latest_per_key(
        ext, ["user_id", "session_id", "item_in_session"], ["artist", "song", "first_name", "last_name"]
    )
    return t.select("user_id", "session_id", "item_in_session", "artist", "song", "first_name", "last_name")


def song_listeners(ext: DataFrame) -> DataFrame:
    """``song_title``: each listener of a title once; equal titles by other artists share it."""
    t = _latest_per_key(ext, ["song", "user_id"], ["first_name", "last_name"])
    return t.select("song", "user_id", "first_name", "last_name")


# name -> (builder, partition key, clustering key, whether one key can hold a large part of the rows)
SERVING_TABLES = {
    "session_item_hist": (session_items, ["session_id"], ["item_in_session"], False),
    "user_session_hist": (user_sessions, ["user_id", "session_id"], ["item_in_session"], True),
    "song_title": (song_listeners, ["song"], ["user_id"], True),
}


def write_serving_table(wh: Warehouse, ext: DataFrame, name: str, buckets: int) -> DataFrame:
    build, pk, ck, split_keys = SERVING_TABLES[name]
    wh.write_keyed(build(ext), name, pk, ck, buckets, split_keys)
    return wh.table(name)


# -- lookups -----------------------------------------------------------------------------------
def session_item(table: DataFrame, session_id: int, item_in_session: int) -> DataFrame:
    """What played at this position of this session? Literal filters prune to one bucket."""
    return table.where((F.col("session_id") == F.lit(session_id)) & (F.col("item_in_session") == F.lit(item_in_session))).select(
        "artist", "song", "length"
    )


def user_session(table: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """What did this user play in this session, in item order, numbered from 1?"""
    rows = table.where((F.col("user_id") == F.lit(user_id)) & (F.col("session_id") == F.lit(session_id)))
    rows = rows.select("item_in_session", "artist", "song", "first_name", "last_name")
    return dense_sequence(rows, ["item_in_session"], "position").select(
        F.col("position").cast("int"), "item_in_session", "artist", "song", "first_name", "last_name"
    )


def song_listeners_of(table: DataFrame, song: str) -> DataFrame:
    """Who listened to this title? Each user once, in user order, numbered from 1."""
    rows = table.where(F.col("song") == F.lit(song)).select("user_id", "first_name", "last_name")
    return dense_sequence(rows, ["user_id"], "position").select(
        F.col("position").cast("int"), "user_id", "first_name", "last_name"
    )


def first_line(ext: DataFrame, required: list[str]) -> dict:
    """Bound values of a lookup: the listed fields of the first extract line (in file and line
    order) where they are all present. Only that one row reaches the driver."""
    rows = ext
    for c in required:
        rows = rows.where(F.col(c).isNotNull())
    head = rows.orderBy(*LINE_ORDER).select(*required).limit(1).collect()
    return head[0].asDict() if head else {c: None for c in required}


def first_line_any(ext: DataFrame, cols: list[str]) -> dict:
    head = ext.orderBy(*LINE_ORDER).select(*cols).limit(1).collect()
    return head[0].asDict() if head else {c: None for c in cols}


# -- runners -----------------------------------------------------------------------------------
def _extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_extract(csv_fields(spark, data_dir))


def _serving_run(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    wh = warehouse_for(spark, name)
    return write_serving_table(wh, _extract(spark, data_dir), name, _buckets(spark))


def table_session_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``session_item_hist`` from the CSV log and return its stored rows."""
    return _serving_run(spark, data_dir, "session_item_hist")


def table_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``user_session_hist`` from the CSV log and return its stored rows."""
    return _serving_run(spark, data_dir, "user_session_hist")


def table_song_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``song_title`` from the CSV log and return its stored rows."""
    return _serving_run(spark, data_dir, "song_title")


def query_session_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the session-item lookup for the key of the extract's first line."""
    ext = _extract(spark, data_dir)
    bound = first_line_any(ext, ["session_id", "item_in_session"])
    asked = ext.where(F.col("session_id") == F.lit(bound["session_id"]))
    return session_item(session_items(asked), bound["session_id"], bound["item_in_session"])


def query_user_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the user-session lookup for the first extract line with a user and a session."""
    ext = _extract(spark, data_dir)
    bound = first_line(ext, ["user_id", "session_id"])
    asked = ext.where(F.col("session_id") == F.lit(bound["session_id"]))
    return user_session(user_sessions(asked), bound["user_id"], bound["session_id"])


def query_song_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the song-listeners lookup for the title of the extract's first line."""
    ext = _extract(spark, data_dir)
    bound = first_line_any(ext, ["song"])
    asked = ext.where(F.col("song") == F.lit(bound["song"]))
    return song_listeners_of(song_listeners(asked), bound["song"])


# -- quoted CSV sink ---------------------------------------------------------------------------
def write_quoted_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header line, every field quoted, inner quotes doubled, NULL as
    ``""`` and no trimming."""
    out = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in df.columns])
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("quoteAll", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_quoted_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV written by ``write_quoted_csv`` back as strings; an empty field comes back as ''."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def write_csv_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event extract as quoted CSV and return the files read back."""
    from encore.session import run_folder

    ext = extract_fields(csv_fields(spark, data_dir)).select(*EXTRACT_COLUMNS)
    path = run_folder(spark, "event_extract")
    write_quoted_csv(ext, path)
    return read_quoted_csv(spark, path, EXTRACT_COLUMNS)
