"""Find benchmark texts inside training documents with a positional inverted index.

Only the rarest words of the benchmark need postings: every window of an item is looked up by its
rarest word, counted over the whole corpus, and by a few more that a near copy may have kept. A
posting holds the document, the position and the words around it, so the lists of the other words
are intersected at their offsets right there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import stored
from encore.llm.words import words
from encore.sources.tables import read_table

#: Words that are looked up in one pass over the corpus. They are broadcast, at most 64 bytes each.
WORDS_PER_PASS = 500_000
#: Longer words are looked up by their hash.
LONGEST_KEY = 64


def _key(word: Column) -> Column:
    return F.when(F.octet_length(word) > LONGEST_KEY, F.sha2(word, 256)).otherwise(word)


def _in_passes(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """The exploded ``texts`` whose ``key`` is in ``keys``, in as many passes as the keys need."""
    passes = -(-keys.count() // WORDS_PER_PASS) or 1
    parts = [keys.filter(F.pmod(F.xxhash64("key"), F.lit(passes)) == i) for i in range(passes)]
    return reduce(DataFrame.unionByName, [texts.join(F.broadcast(part), "key") for part in parts])


def _agreeing(a: Column, b: Column) -> Column:
    """How many elements two arrays share from their start on."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs == 0, F.size(a)).otherwise(differs.cast("int") - 1)


def _before(found: Column, at: Column, reach: int) -> Column:
    """Up to ``reach`` words before position ``at`` (from 0), the nearest first."""
    return F.reverse(F.slice(found, F.greatest(at - (reach - 1), F.lit(1)), F.least(at, F.lit(reach))))


def _after(found: Column, at: Column, reach: int) -> Column:
    return F.slice(found, at + 2, F.lit(reach))


def benchmark_anchors(items: DataFrame, frequency: DataFrame, window: int, near_share: float) -> DataFrame:
    """The places of ``items (item, item_id, found)`` that hold one of the rarest words of some window.

    Of each window these are one word more than may differ in a near copy, so such a copy holds at
    least one of them. ``frequency (key, uses)`` counts words in the corpus; words that it lacks
    differ in every copy and are not looked up.
    """
    places = items.select("item", F.posexplode("found").alias("at", "word")).withColumn("key", _key(F.col("word")))
    uses = (
        places.join(frequency, "key", "left")
        .groupBy("item")
        .agg(F.array_sort(F.collect_list(F.struct("at", F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "key").alias("word")))).alias("uses"))
    )
    width = F.least(F.size("uses"), F.lit(window))
    # The small term keeps 0.2 * 10 from falling below 2.
    may_differ = F.floor((1 - near_share) * width + 1e-9).cast("int")

    def rarest(first: Column) -> Column:
        part = F.slice("uses", first, width)
        ranked = F.array_sort(F.array_distinct(F.transform(part, lambda u: u.word)))
        last = F.array_max(F.slice(ranked, 1, may_differ + 1))
        chosen = F.transform(F.array(last), lambda most: F.filter(part, lambda u: (u.word <= most) & (u.word.uses > 0)))
        return F.transform(F.flatten(chosen), lambda u: u["at"])

    anchors = F.flatten(F.transform(F.sequence(F.lit(1), F.size("uses") - width + 1), rarest))
    return (
        items.join(uses.select("item", F.explode(F.array_distinct(anchors)).alias("place")), "item")
        .select(
            "item_id",
            _key(F.get("found", F.col("place"))).alias("key"),
            _before(F.col("found"), F.col("place"), window - 1).alias("item_before"),
            _after(F.col("found"), F.col("place"), window - 1).alias("item_after"),
            F.least(F.size("found"), F.lit(window)).alias("needed"),
        )
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    near_share: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document: how much of it repeats benchmark items.

    A window is ``window`` consecutive words of an item; a shorter item is one window. Returns
    ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence of a window), ``n_items`` (items
    with such a window), ``items_sha256`` (of their ids, sorted as text and joined by commas),
    ``contaminated`` (``n_hit > 0``), ``n_near`` (places where a rare word of an item stands among the
    words around it in the item, at least ``near_share`` of them all and in any order, but no window
    occurs), ``near_items`` (the sorted ids of the items at these places) and ``text_hash`` (tells
    apart rows of one id).

    NULL texts have no words; items without words match nothing; repeated items and ids of items
    count once, and an item without id counts no item. Repeated documents each get their row. Empty
    tables work on either side. Other columns are not read.
    """
    reach = window - 1
    items = stored(
        benchmark.select(F.col(item_id_col).cast("string").alias("item_id"), words(F.col(item_text_col)).alias("found"))
        .filter(F.size("found") > 0)
        .distinct()
        .withColumn("item", F.monotonically_increasing_id()),
        "benchmark-items",
    )
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text_col).alias("text_hash"),
        words(F.col(text_col)).alias("found"),
    )
    terms = items.select(F.explode("found").alias("word")).select(_key(F.col("word")).alias("key")).distinct()
    used = texts.select(F.explode("found").alias("word")).select(_key(F.col("word")).alias("key"))
    frequency = stored(_in_passes(used, terms).groupBy("key").agg(F.count(F.lit(1)).alias("uses")), "word-uses")
    anchors = stored(benchmark_anchors(items, frequency, window, near_share), "anchors")

    # An empty word ends each document: its position is the number of words.
    ends = docs.sparkSession.createDataFrame([("",)], "key string")
    postings = texts.select("row", "doc_id", "text_hash", "found", F.posexplode(F.concat("found", F.array(F.lit("")))).alias("at", "word"))
    index = stored(
        _in_passes(postings.withColumn("key", _key(F.col("word"))), anchors.select("key").distinct().union(ends)).select(
            "key", "row", "doc_id", "text_hash", "at",
            F.when(F.col("key") != "", _before(F.col("found"), F.col("at"), reach)).alias("before"),
            F.when(F.col("key") != "", _after(F.col("found"), F.col("at"), reach)).alias("after"),
        ),
        "postings",
    )

    left, right = _agreeing(F.col("item_before"), F.col("before")), _agreeing(F.col("item_after"), F.col("after"))
    around = F.array_distinct(F.concat("item_before", "item_after"))
    shared = F.size(F.array_intersect(around, F.concat("before", "after")))
    matches = (
        index.filter(F.col("key") != "")
        .join(anchors, "key")
        .select("row", "item_id", "at", "needed", left.alias("left"), right.alias("right"), (shared + 1 >= near_share * (F.size(around) + 1)).alias("near"))
        .withColumn("exact", F.col("left") + F.col("right") + 1 >= F.col("needed"))
        .filter("exact or near")
        .groupBy("row")
        .agg(
            F.array_sort(
                F.collect_set(F.when(F.col("exact"), F.struct((F.col("at") - F.col("left")).alias("first"), (F.col("at") + F.col("right") + 1).alias("end"))))
            ).alias("ranges"),
            F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
            F.count_distinct(F.when(~F.col("exact"), F.col("at"))).alias("n_near"),
            F.array_sort(F.collect_set(F.when(~F.col("exact"), F.col("item_id")))).alias("near_items"),
        )
    )
    covered = F.aggregate(
        "ranges",
        F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("upto")),
        lambda done, r: F.struct(
            (done.hit + F.greatest(F.lit(0), r.end - F.greatest(r.first, done.upto))).alias("hit"),
            F.greatest(done.upto, r.end).alias("upto"),
        ),
        lambda done: done.hit,
    )
    n_hit = F.coalesce(covered, F.lit(0).cast("long"))
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return (
        index.filter(F.col("key") == "")
        .join(matches, "row", "left")
        .select(
            "doc_id",
            F.col("at").cast("long").alias("n_words"),
            n_hit.alias("n_hit"),
            F.size(listed).cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", listed), 256).alias("items_sha256"),
            (n_hit > 0).alias("contaminated"),
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.coalesce("near_items", F.array().cast("array<string>")).alias("near_items"),
            "text_hash",
        )
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a window of ``benchmark``; all columns stay."""
    # Near copies stay, so none are looked for.
    found = contamination(docs, benchmark, near_share=1.0, id_col=id_col, text_col=text_col).filter("contaminated")
    found = found.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"))
    same = docs[id_col].eqNullSafe(found["found_id"]) & (F.xxhash64(docs[text_col]) == found["found_hash"])
    return docs.join(found, same, "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the folder against every benchmark item, in windows of 10 words."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("text_hash")
