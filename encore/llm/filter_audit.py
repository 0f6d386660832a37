"""How text filters interact: what each removes, alone and after others, in every order of them.

Five filters look at whole texts: A too few words, B too few different words, C too many capitals,
D signs of markup or code, E a copy of an earlier document. Every document gets one bit for each
filter that it fails. Documents are then counted by their combination of bits, and the counts of all
orders follow from those few combinations.
"""

from __future__ import annotations

import functools
import itertools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import stored
from encore.sources.tables import read_table

FILTERS = "ABCDE"
LEAST_WORDS = 200
#: Least share of different words, and largest share of the letters A-Z, in per cent.
DISTINCT_PERCENT, CAPITAL_PERCENT = 50, 3
SIGNS = "[#$%&*|]"
#: Copies that are compared with their first text in one task.
COPIES_A_TASK = 1000
#: The hashes that several documents share are broadcast up to this number and shuffled beyond it.
BROADCAST_ROWS = 1_000_000

_COPY = 1 << FILTERS.index("E")


def _words(text: Column) -> Column:
    spaced = functools.reduce(lambda t, space: F.replace(t, F.lit(space), F.lit(" ")), "\t\n\v\f\r", text)
    return F.array_remove(F.split(spaced, " "), "")


def failures(docs: DataFrame) -> DataFrame:
    """``doc_id, part, hash, failed`` of ``docs (doc_id, part, hash, text)``: the filters A to D that each text fails."""
    words, distinct = F.size("words"), F.size(F.array_distinct("words"))
    capitals = F.regexp_count("text", F.lit("[A-Z]")).cast("long")
    fails = [
        words < LEAST_WORDS,
        100 * distinct < DISTINCT_PERCENT * words,
        100 * capitals > CAPITAL_PERCENT * F.length("text"),
        F.col("text").rlike(SIGNS),
    ]
    bits = functools.reduce(operator.add, (F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)))
    return docs.withColumn("words", _words(F.col("text"))).select("doc_id", "part", "hash", bits.alias("failed"))


def copies(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """``doc_id, part, hash`` of the ``docs (doc_id, part, hash, text)`` whose text a smaller id has too.

    Only texts that repeat in ``hashes (hash)`` are compared. The first of each text meets its copies
    in as many places as they need, so a text that makes up much of the corpus keeps many tasks busy.
    """
    repeated = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    repeated = stored(repeated.select("hash", F.ceil(F.col("rows") / COPIES_A_TASK).alias("places")), "repeated-hashes")
    suspects = docs.join(F.broadcast(repeated) if repeated.count() <= BROADCAST_ROWS else repeated, "hash")
    first = suspects.groupBy("hash", "text", "places").agg(F.min("doc_id").alias("first_id"))
    first = first.select("hash", "text", "first_id", F.explode(F.sequence(F.lit(0), F.col("places") - 1)).alias("place")).alias("f")
    later = suspects.withColumn("place", F.pmod(F.xxhash64("doc_id"), "places")).alias("l")
    same = [F.col(f"l.{c}") == F.col(f"f.{c}") for c in ("hash", "place", "text")]
    return later.join(first, functools.reduce(operator.and_, same) & F.expr("l.doc_id > f.first_id"), "left_semi").select("doc_id", "part", "hash")


def failure_combinations(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """``part, failed, docs, good, toxic``: documents by the filters they fail, one bit each from A on."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    whole = docs.select(F.col(id_col).alias("doc_id"), part.alias("part"), F.xxhash64(text).alias("hash"), text.alias("text"))
    failed = stored(failures(whole), "filter-failures")
    both = failed.withColumn("rows", F.lit(1)).union(copies(whole, failed.select("hash")).select("*", F.lit(_COPY), F.lit(0)))
    is_one = lambda mark: F.max((F.col(mark) == 1).cast("int"))
    marks = labels.groupBy("doc_id").agg(is_one("quality").alias("good"), is_one("toxic").alias("toxic"))
    documents = (
        both.join(marks, "doc_id", "left")
        .groupBy("doc_id", "hash", "part")
        .agg(F.bit_or("failed").alias("failed"), F.sum("rows").alias("docs"), *[F.coalesce(F.max(m), F.lit(0)).alias(m) for m in ("good", "toxic")])
    )
    marked = [F.sum(F.col("docs") * F.col(m)).alias(m) for m in ("good", "toxic")]
    return documents.groupBy("part", "failed").agg(F.sum("docs").alias("docs"), *marked)


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """One row per part, order of the five filters and step: what the step's filter does there.

    Returns ``part`` (a value of ``part_col``), ``filter_order``, ``step`` (from 1) and documents of the
    part: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter but removed
    before), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed here, of
    ``labels.quality`` or ``labels.toxic`` 1), and ``shapley`` (removed by the filter, over all orders).

    A NULL text is empty, a NULL part an empty string. Documents without a label count as neither good
    nor toxic; of several labels of an id, a 1 decides. Repeated rows count each, and none is a copy of
    its own id. An empty table gives no rows; other columns are not read.
    """
    orders = ["".join(order) for order in itertools.permutations(FILTERS)]
    counted = stored(failure_combinations(docs, labels, id_col, text_col, part_col), "failure-combinations")
    ordered = counted.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders))))
    ordered = ordered.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    place = {1 << i: F.instr("filter_order", letter) for i, letter in enumerate(FILTERS)}
    fails = lambda at: functools.reduce(operator.or_, (at(p) & (F.col("failed").bitwiseAND(bit) > 0) for bit, p in place.items()))
    here, before = fails(lambda p: p == F.col("step")), fails(lambda p: p < F.col("step"))
    total = lambda amount, *conditions: F.sum(F.when(functools.reduce(operator.and_, conditions), F.col(amount)).otherwise(0))
    # Of the filters that a document fails, each removes it in an equal share of the orders.
    of_orders = F.col("docs") * (F.lit(len(orders)) / F.bit_count("failed")).cast("long")
    return ordered.groupBy("part", "filter_order", "step").agg(
        total("docs", ~here, ~before).alias("kept"),
        total("docs", here, ~before).alias("removed"),
        total("docs", here, before).alias("redundant"),
        total("docs", here, F.bit_count("failed") == 1).alias("unique_fails"),
        total("good", here, ~before).alias("good_lost"),
        total("toxic", here, ~before).alias("toxic_lost"),
        F.sum(F.when(here, of_orders).otherwise(0)).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the folder's documents by language."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
