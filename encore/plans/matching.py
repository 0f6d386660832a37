"""Find catalog songs for plays whose title, artist or length is written a little differently."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.ids import md5_play_id
from encore.functions.times import epoch_ms_to_second
from encore.operators.loads import Warehouse
from encore.plans import star
from encore.plans.staging import warehouse_for
from encore.sources import tables

PLAYED = ["song", "artist", "length"]
#: A song with more than this share of all plays is joined by broadcast, so there are at most as many as its inverse.
POPULAR_SHARE = 1 / 1000


def caseless(text: str) -> Column:
    """A key for a text column: texts that differ only in case, Unicode form or outer white space share it.

    This is canonical caseless matching with full case folding, which no built-in function offers. The
    function is sent to the executors whole, so they need not have this package.
    """

    def fold(texts: pd.Series) -> pd.Series:
        form = unicodedata.normalize
        return texts.map(lambda t: form("NFD", form("NFD", t).casefold()).strip(), na_action="ignore")

    return F.pandas_udf(fold, "string")(text)


def resolved_titles(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog song of every distinct ``(song, artist, length)`` of the plays, with its number of plays.

    ``match`` is ``exact`` if a catalog row equals all three, ``near`` if one has the same title and
    artist apart from case, Unicode form and outer white space, and a duration less than a second
    off, else ``none``. The smallest difference wins, then the smallest song id and file.

    Plays are counted before they meet the catalog, so popular songs are one row each, and both sides
    are joined on whole seconds: the song's own and its two neighbours.
    """
    played = play_rows.groupBy(*PLAYED).agg(F.count(F.lit(1)).alias("plays"))
    wanted = played.where("song is not null and artist is not null and length is not null").select(
        *PLAYED, caseless("song").alias("title_key"), caseless("artist").alias("artist_key"), F.floor("length").alias("second")
    )
    seconds = F.explode(F.array(*[F.floor("duration") + n for n in (-1, 0, 1)]))
    songs = catalog.select(
        "title", "artist_name", "duration", "song_id", "artist_id", "file_path",
        caseless("title").alias("title_key"), caseless("artist_name").alias("artist_key"), seconds.alias("second"),
    )
    off = F.round(F.abs(F.col("duration") - F.col("length")), 5)
    equal = (F.col("title") == F.col("song")) & (F.col("artist_name") == F.col("artist")) & (F.col("duration") == F.col("length"))
    candidates = wanted.join(songs, ["title_key", "artist_key", "second"]).where(off < 1)
    best = candidates.groupBy(*PLAYED).agg(F.min(F.struct((~equal).alias("near"), off.alias("off"), "song_id", "file_path", "artist_id")).alias("best"))
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"b.{c}")) for c in PLAYED]
    kind = F.when(F.col("best").isNull(), "none").when(F.col("best.near"), "near").otherwise("exact")
    return played.alias("p").join(best.alias("b"), same, "left").select(
        *[f"p.{c}" for c in PLAYED], "plays", kind.alias("match"), "best.song_id", "best.artist_id"
    )


def with_resolved_songs(play_rows: DataFrame, resolved: DataFrame, give: tuple[str, ...] = ("song_id", "artist_id")) -> DataFrame:
    """Every play with the columns ``give`` that ``resolved`` has for it, in one scan of the plays.

    Songs that make up much of all plays would gather in one task of a shuffled join. They are few, so
    they are broadcast first; the plays they settle then pass the join spread over many tasks.
    """
    found = resolved.where("song_id is not null")
    total = resolved.agg(F.sum("plays")).first()[0] or 0
    popular = found.where(F.col("plays") > POPULAR_SHARE * total).select(*[F.col(c).alias(f"_{c}") for c in PLAYED], F.struct(*give).alias("_popular"))
    known = play_rows.join(F.broadcast(popular), [F.col(c) == F.col(f"_{c}") for c in PLAYED], "left").drop(*[f"_{c}" for c in PLAYED])
    others = found.where(F.col("plays") <= POPULAR_SHARE * total).select(*PLAYED, F.struct(*give).alias("_other"))
    open_song = F.when(F.col("_popular").isNull(), F.col("song"))
    joined = star.left_join_keys(known, others.withColumnsRenamed({c: f"r_{c}" for c in PLAYED}), [(open_song, "r_song"), (F.col("artist"), "r_artist"), (F.col("length"), "r_length")], ["_other"])
    song = F.coalesce("_popular", "_other")
    return joined.select(*play_rows.columns, *[song[c].alias(c) for c in give])


def resolve_songs(wh: Warehouse, log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Write ``played_titles`` and ``songplays``, one row per play with the song found; returns the former."""
    play_rows = star.plays(log)
    wh.replace(resolved_titles(play_rows, catalog), "played_titles")
    titles = wh.table("played_titles")
    start = epoch_ms_to_second("ts")
    facts = with_resolved_songs(play_rows, titles)
    wh.replace(star.fact_columns(facts, md5_play_id(F.col("sessionId"), start), start), "songplays")
    return titles


def job_resolve_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder's plays with songs found despite differences in writing; each title's match."""
    return resolve_songs(warehouse_for(spark, "job_resolve_songs"), tables.play_log(spark, data_dir), tables.song_catalog(spark, data_dir))
