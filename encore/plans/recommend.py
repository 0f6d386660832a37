"""Recommend songs that a listener has not played yet, from what listeners with similar taste play."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.ordering import dense_sequence
from encore.plans import star
from encore.plans.matching import PLAYED
from encore.session import checkpoint_root
from encore.sources import tables

LIST_LENGTH = 10
#: Listeners are grouped into this many audiences by the artists they play, hashed to ``TASTE_SIZE`` numbers.
AUDIENCES = 16
TASTE_SIZE = 64
#: An audience's own chart counts as much as the overall one once it has this many plays.
PRIOR_PLAYS = 5_000


def heard_songs(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(user_id, song_id, artist, plays)``: the catalog songs that each listener played, and how often.

    A play counts for the smallest song id with its title, artist and duration.
    """
    counted = star.with_user_id(play_rows).where("user_id is not null").groupBy("user_id", *PLAYED).agg(F.count(F.lit(1)).alias("plays"))
    songs = catalog.groupBy(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length"))
    found = counted.join(songs.agg(F.min("song_id").alias("song_id")), PLAYED)
    return found.groupBy("user_id", "song_id").agg(F.min("artist").alias("artist"), F.sum("plays").alias("plays"))


def audiences(heard: DataFrame) -> DataFrame:
    """``(user_id, audience, songs)``: every listener with one of ``AUDIENCES`` groups and the number of songs heard."""
    by_artist = heard.groupBy("user_id", F.pmod(F.xxhash64("artist"), F.lit(TASTE_SIZE)).cast("int").alias("n"))
    weights = by_artist.agg(F.sqrt(F.sum("plays")).alias("w"), F.count(F.lit(1)).alias("songs"))
    taste = weights.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("n", "w"))).alias("taste"), F.sum("songs").alias("songs"))
    numbers = F.array(*[F.coalesce(F.try_element_at("taste", F.lit(i)), F.lit(0.0)) for i in range(TASTE_SIZE)])
    vectors = Normalizer(inputCol="v", outputCol="features").transform(taste.select("user_id", "songs", array_to_vector(numbers).alias("v"))).drop("v").checkpoint()
    # Only the row solver copes with fewer different tastes than audiences.
    model = KMeans(k=AUDIENCES, seed=1, maxIter=10, solver="row", predictionCol="audience").fit(vectors)
    return model.transform(vectors).select("user_id", "audience", "songs")


def audience_charts(heard: DataFrame, listeners: DataFrame) -> DataFrame:
    """``(audience, place, song_id)``: all songs in each audience's order, places from 1 without gaps.

    Songs rank by their share of the audience's plays, which leans on the share of all plays as long as
    the audience has few.
    """
    own = heard.join(listeners, "user_id").groupBy("audience", "song_id").agg(F.sum("plays").alias("own"))
    overall = own.groupBy("song_id").agg(F.sum("own").alias("total"))
    every = overall.select("song_id", "total", F.explode(F.sequence(F.lit(0), F.lit(AUDIENCES - 1))).alias("audience"))
    all_plays = heard.agg(F.sum("plays")).first()[0]
    score = F.coalesce("own", F.lit(0)) + F.col("total") * PRIOR_PLAYS / all_plays
    scored = every.join(own, ["audience", "song_id"], "left").select("audience", (-score).alias("worse"), "song_id")
    ordered = dense_sequence(scored, ["audience", "worse", "song_id"], "position")
    first = ordered.groupBy("audience").agg(F.min("position").alias("first"))
    return ordered.join(F.broadcast(first), "audience").select("audience", (F.col("position") - F.col("first") + 1).alias("place"), "song_id")


def recommended_songs(play_rows: DataFrame, catalog: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
    """``(user_id, rank, song_id)``: up to ``length`` songs for every listener who played a catalog song.

    Recommended songs were played by someone, but not by the listener. A list is shorter only if no more
    such songs exist. Without plays there are no rows.

    A listener who heard ``n`` songs finds ``length`` new ones among the first ``n + length`` of the
    audience's chart. Only these are compared with the songs heard, so the work grows with the plays and
    not with listeners times songs.
    """
    checkpoint_root(play_rows.sparkSession)
    heard = heard_songs(play_rows, catalog).checkpoint()
    if heard.isEmpty():
        return heard.select("user_id", F.lit(0).alias("rank"), "song_id")
    listeners = audiences(heard).checkpoint()
    places = listeners.select("user_id", "audience", F.explode(F.sequence(F.lit(1).cast("long"), F.col("songs") + length)).alias("place"))
    offered = places.join(audience_charts(heard, listeners), ["audience", "place"]).join(heard, ["user_id", "song_id"], "left_anti")
    best = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    return offered.withColumn("rank", best).where(F.col("rank") <= length).select("user_id", "rank", "song_id")


def job_recommend_songs(spark: SparkSession, data_dir: str, until: str = "2019-01-21") -> DataFrame:
    """Ten songs for every listener of the folder, learned from the plays before ``until`` (UTC)."""
    before = F.unix_millis(F.to_timestamp(F.lit(f"{until}T00:00:00Z")))
    play_rows = star.plays(tables.play_log(spark, data_dir)).where(F.col("ts") < before)
    return recommended_songs(play_rows, tables.song_catalog(spark, data_dir))
