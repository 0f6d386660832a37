"""Merge catalog entries that name the same song, so that its plays are not split between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.ids import md5_play_id
from encore.functions.times import epoch_ms_to_second
from encore.operators.components import smallest_of_group
from encore.operators.loads import Warehouse
from encore.plans import star
from encore.plans.matching import PLAYED, caseless, with_resolved_songs
from encore.plans.staging import warehouse_for
from encore.sources import tables


def merged_ids(catalog: DataFrame) -> DataFrame:
    """``(song_id, kept_song_id)`` for every song id of the catalog.

    Rows name the same song if their song id is equal, or if their duration is equal and their title and
    artist are equal apart from case, Unicode form and outer white space. Songs linked by a chain of such
    rows are one song, which keeps its smallest id. NULL equals nothing.

    Every entry is linked to the smallest id of its title only, so a title with many entries gives as many
    links and not all pairs. Songs with one id, nearly all of them, skip the search for chains.
    """
    titles = catalog.select("song_id", caseless("title").alias("title"), caseless("artist_name").alias("artist"), "duration").distinct()
    known = titles.dropna()
    smallest = known.groupBy("title", "artist", "duration").agg(F.min("song_id").alias("other"), F.max("song_id").alias("largest"))
    shared = smallest.where("other < largest").drop("largest")
    links = known.join(shared, ["title", "artist", "duration"]).where("song_id <> other").select(F.col("song_id").alias("value"), "other")
    groups = smallest_of_group(links).select(F.col("value").alias("song_id"), F.col("smallest").alias("kept"))
    ids = catalog.where("song_id is not null").select("song_id").distinct()
    return ids.join(groups, "song_id", "left").select("song_id", F.coalesce("kept", "song_id").alias("kept_song_id"))


def merge_songs(wh: Warehouse, log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Write ``song_ids``, ``songs`` and ``songplays`` with merged songs; how each song id was merged.

    ``songs`` has one row per kept id, from its own first catalog file. ``songplays`` has one row per play,
    with the kept id of the song whose title, artist and duration equal its own, or NULL. Every id is
    listed with the number of ids of its song and the plays of the whole song. Merging the merged
    catalog again changes nothing.
    """
    wh.replace(merged_ids(catalog), "song_ids")
    ids = wh.table("song_ids")
    kept = ids.where("song_id = kept_song_id").select("song_id")
    wh.replace(star.songs_first(catalog).join(kept, "song_id", "left_semi"), "songs")

    play_rows = star.plays(log)
    artists = star.songs_first(catalog).select(F.col("song_id").alias("kept_song_id"), "artist_id")
    names = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length"), "song_id")
    # Entries with the same title, artist and duration are one song by now, so any of them gives its kept id.
    songs = names.dropna().groupBy(*PLAYED).agg(F.min("song_id").alias("song_id")).join(ids, "song_id").join(artists, "kept_song_id")
    counted = play_rows.groupBy(*PLAYED).agg(F.count(F.lit(1)).alias("plays"))
    found = counted.join(songs, PLAYED, "left").select(*PLAYED, "plays", F.col("kept_song_id").alias("song_id"), "artist_id")
    wh.replace(found, "played_songs")
    start = epoch_ms_to_second("ts")
    facts = with_resolved_songs(play_rows, wh.table("played_songs"))
    wh.replace(star.fact_columns(facts, md5_play_id(F.col("sessionId"), start), start), "songplays")

    plays = wh.table("songplays").groupBy(F.col("song_id").alias("kept_song_id")).agg(F.count(F.lit(1)).alias("plays"))
    sizes = ids.groupBy("kept_song_id").agg(F.count(F.lit(1)).alias("merged_ids"))
    whole = sizes.join(plays, "kept_song_id", "left").select("kept_song_id", "merged_ids", F.coalesce("plays", F.lit(0)).alias("plays"))
    return ids.join(whole, "kept_song_id").select("song_id", "kept_song_id", "merged_ids", "plays")


def job_merge_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the folder's catalog and load its plays with the merged songs."""
    return merge_songs(warehouse_for(spark, "job_merge_songs"), tables.play_log(spark, data_dir), tables.song_catalog(spark, data_dir))
