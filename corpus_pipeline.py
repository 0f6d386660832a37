"""Turn raw documents into packed training sequences, one stage after another.

Each stage takes ``(spark, docs, data_dir)`` and returns what the next one works on. All but the last
return the columns of ``documents``. Run it with ``run(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm.decontamination import without_contaminated
from encore.llm.line_dedup import without_repeated_lines
from encore.llm.near_dedup import without_near_duplicates
from encore.llm.packing import pack_corpus
from encore.llm.quality import without_poor
from encore.llm.storage import stored
from encore.sources.tables import read_table


def reject_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of poor quality, as learned from the folder's labels."""
    return without_poor(docs, read_table(spark, data_dir, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that repeat an earlier document out of the texts."""
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that quote the folder's benchmark."""
    return without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences: one row per piece of a document."""
    return pack_corpus(docs)


STAGES = [
    ("quality classifier", reject_poor),
    ("line dedup", cut_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the folder's documents; each result is written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
