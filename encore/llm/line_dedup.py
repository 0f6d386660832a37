"""Remove passages that repeat an earlier document, by windows of three consecutive lines or of many words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import stored
from encore.sources.tables import read_table


def _hashes(tag: int, *lines: Column) -> list[Column]:
    """A 128-bit key: 64 bits would confuse some of the windows of a very large corpus."""
    return [F.xxhash64(F.lit(tag), *lines).alias("h1"), F.xxhash64(*lines, F.lit(tag)).alias("h2")]


def line_windows(docs: DataFrame, passage_words: int, id_col: str, text_col: str) -> DataFrame:
    """One row per window: its key, its document and the numbers of its lines."""
    numbered = F.transform(F.split(F.col(text_col), "\n"), lambda line, i: F.struct(F.trim(line).alias("line"), i.alias("at")))
    threes = F.transform(
        F.sequence(F.lit(0), F.size("lines") - 3),
        lambda i: F.struct(
            *_hashes(3, *[F.get("lines", i + k)["line"] for k in range(3)]),
            F.array(*[F.get("lines", i + k)["at"] for k in range(3)]).alias("covers"),
        ),
    )
    n_words = lambda line: F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1
    ones = F.transform(
        F.filter("lines", lambda x: n_words(x.line) >= passage_words),
        lambda x: F.struct(*_hashes(1, x.line), F.array(x["at"]).alias("covers")),
    )
    # The last line has no next one, which makes its condition NULL.
    neighbours = F.zip_with("lines", F.slice("lines", 2, F.size("lines")), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    short = lambda line: n_words(line) < passage_words
    twos = F.transform(
        F.filter(neighbours, lambda x: short(x.a.line) & short(x.b.line) & (n_words(x.a.line) + n_words(x.b.line) >= passage_words)),
        lambda x: F.struct(*_hashes(2, x.a.line, x.b.line), F.array(x.a["at"], x.b["at"]).alias("covers")),
    )
    passages = F.concat(ones, twos)
    return (
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.xxhash64(text_col).alias("text_hash"),
            F.filter(numbered, lambda x: x.line != "").alias("lines"),
        )
        .select("doc_id", "text_hash", F.explode(F.when(F.size("lines") >= 3, F.concat(threes, passages)).otherwise(passages)).alias("w"))
        .select("doc_id", "text_hash", "w.*")
    )


def without_repeated_lines(docs: DataFrame, passage_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with later occurrences of repeated passages cut from ``text_col``.

    Every three consecutive lines are a window; blank lines are skipped and spaces around lines do
    not matter. A line of at least ``passage_words`` words is also a window of its own, and so are two
    consecutive lines that only together have as many; so long passages are found between different
    neighbours. Of each window that occurs more than once in
    the corpus, the first by id and line stays, and the lines of the others go. A line that goes has
    an earlier copy that stays. Lines that are kept, and texts without repeats, keep every character.

    All rows and columns stay; a document that repeats others throughout keeps an empty text. NULL
    texts stay NULL. Rows with the same id and text are one document and are cut alike.
    """
    windows = stored(line_windows(docs, passage_words, id_col, text_col), "line-windows")
    place = F.struct("doc_id", "text_hash", F.get("covers", F.lit(0)).alias("line"))
    repeated = stored(
        windows.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("uses"), F.min(place).alias("kept")).filter("uses > 1").drop("uses"),
        "repeated-windows",
    )
    later = (
        windows.join(repeated, ["h1", "h2"])
        .filter(~place.eqNullSafe(F.col("kept")))
        .select(F.col("doc_id").alias("cut_id"), F.col("text_hash").alias("cut_hash"), F.explode("covers").alias("line"))
        .groupBy("cut_id", "cut_hash")
        .agg(F.array_sort(F.collect_set("line")).alias("cut"))
    )
    whole = docs.select(F.struct("*").alias("document"), F.col(id_col).alias("whole_id"), F.xxhash64(text_col).alias("whole_hash"))
    same = whole["whole_id"].eqNullSafe(later["cut_id"]) & (whole["whole_hash"] == later["cut_hash"])
    text = F.col("document")[text_col]
    joined = whole.join(later, same, "left").select("document", "cut", F.when(F.col("cut").isNotNull(), F.split(text, "\n")).alias("lines"))
    # The runs of lines between those that go.
    after = lambda i: F.when(i == 0, 0).otherwise(F.get("cut", i - 1) + 1)
    runs = F.transform(F.concat("cut", F.array(F.size("lines"))), lambda end, i: F.slice("lines", after(i) + 1, end - after(i)))
    kept = F.when(F.col("cut").isNull(), text).otherwise(F.array_join(F.flatten(runs), "\n"))
    return joined.select(*[kept.alias(c) if c == text_col else F.col("document")[c].alias(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the folder with what is left of its text: ``doc_id, text``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs)
