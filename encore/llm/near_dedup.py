"""Near-duplicate documents by weighted MinHash of word shingles, drawn with darts.

DartMinHash throws darts at each element of a document: a random process seeded by the element gives
their ranks and coordinates, and the earliest dart of each coordinate is the signature. Only about
``k ln k`` darts are thrown per document, however long it is. Documents that agree in a band of
coordinates are candidates. Those that bands connect are then compared exactly, as sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.jaccard_join import set_rows, similar_classes, sketched
from encore.llm.storage import stored
from encore.llm.words import GOLDEN, WORD_LETTERS, mix, shingles, word_hashes
from encore.sources.tables import read_table

SHINGLE = 5
#: Texts of 80 % similarity share a band with a probability of 0.9994, texts of 30 % with 0.003.
BANDS, BAND_ROWS = 40, 8
COORDINATES = BANDS * BAND_ROWS


def dart_signatures(elements: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """For each text the earliest dart in each of the coordinates, as a ``texts x COORDINATES`` table.

    The darts of an element arrive as a Poisson process in rank. Those up to a limit are thrown; the
    limit follows the weight of the text and doubles while a coordinate is empty. Two texts agree in
    a coordinate with a probability equal to their weighted Jaccard similarity. Texts without
    elements keep the largest value everywhere.
    """
    none = np.uint64(2**64 - 1)
    table = np.full(texts * COORDINATES, none)
    weight = np.bincount(owner, minlength=texts)
    limit = COORDINATES * (math.log(COORDINATES) + 2) / np.maximum(weight, 1)
    thrown = np.zeros(len(elements), np.uint64)

    def wait(which: np.ndarray) -> np.ndarray:
        draw = mix(elements[which] + (np.uint64(2) * thrown[which] + np.uint64(1)) * GOLDEN)
        return -np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)

    every = np.arange(len(elements))
    rank = wait(every)
    live = every[rank < limit[owner]]
    while True:
        while len(live):
            dart = mix(elements[live] + (np.uint64(2) * thrown[live] + np.uint64(2)) * GOLDEN)
            cell = owner[live] * COORDINATES + ((dart >> np.uint64(32)) % np.uint64(COORDINATES)).astype(np.int64)
            early = rank[live].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            np.minimum.at(table, cell, early | (dart & np.uint64(0xFFFFFFFF)))
            thrown[live] += np.uint64(1)
            rank[live] += wait(live)
            live = live[rank[live] < limit[owner[live]]]
        short = (table.reshape(texts, COORDINATES) == none).any(axis=1) & (weight > 0)
        if not short.any():
            return table.reshape(texts, COORDINATES)
        limit[short] *= 2
        live = every[short[owner]]
        live = live[rank[live] < limit[owner[live]]]


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    darts = (signatures & np.uint64(0xFFFFFFFF)).reshape(-1, BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), darts.shape[:2])
    for i in range(BAND_ROWS):
        keys = mix(keys * np.uint64(31) + darts[:, :, i] + GOLDEN)
    return keys.view(np.int64)


def near_duplicates(
    docs: DataFrame, similarity: float = 0.8, count_repeats: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document with its class of near duplicates.

    Documents are linked if their sets of five-word shingles have a Jaccard similarity of at least
    ``similarity`` (with ``count_repeats``, weighted by the number of uses), and a class holds
    everything that links connect. Returns ``doc_id``, ``class_id`` (the smallest id in the class),
    ``kept`` (true for one document of each class) and ``text_hash`` (tells apart rows of one id).

    Texts with the same words share a class. So do texts without words if they are equal; NULL
    counts as empty. Repeated rows each get their row. An empty table gives no rows; other columns
    are not read.
    """

    def sketch(texts: list[bytes]) -> list[pa.Array]:
        words = word_hashes(texts)
        elements, owner = shingles(words, SHINGLE, count_repeats)
        filled = np.bincount(owner, minlength=len(texts)) > 0
        bands = _band_keys(dart_signatures(elements, owner, len(texts)))[filled]
        digests = [xxhash.xxh3_128_digest(w.tobytes() if len(w) else b"text " + t) for w, t in zip(words, texts)]
        ends = np.r_[0, np.cumsum(filled * BANDS)]
        return [pa.array(digests, pa.binary()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands.ravel()))]

    sketches = stored(sketched(docs, sketch, "digest binary, keys array<long>", id_col, text_col), "sketches")
    sets_of = lambda rows: set_rows(rows, SHINGLE, WORD_LETTERS, count_repeats)
    classes = similar_classes(docs, sketches, sets_of, round(100 * similarity), id_col, text_col)
    return sketches.join(classes, "digest").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), (F.col("row") == F.col("first.row")).alias("kept"), "text_hash"
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class of near duplicates; all columns stay."""
    kept = near_duplicates(docs, id_col=id_col, text_col=text_col).filter("kept")
    kept = kept.select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    whole = docs.select(F.struct("*").alias("document"), F.col(id_col).alias("whole_id"), F.xxhash64(text_col).alias("whole_hash"))
    keys = ["whole_id", "whole_hash"]
    if not whole.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").isEmpty():
        whole = whole.groupBy(*keys).agg(F.first("document").alias("document"))
    same = whole["whole_id"].eqNullSafe(kept["kept_id"]) & (whole["whole_hash"] == kept["kept_hash"])
    return whole.join(kept, same, "left_semi").select("document.*")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the folder with its class of near duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("text_hash")
