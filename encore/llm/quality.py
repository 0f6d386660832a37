"""Document quality from random-indexing word vectors and a small neural network.

Random indexing gives every word a fixed sparse random vector; a word's meaning is the sum of the
random vectors of its neighbours over the whole corpus. Words are hashed into a table of fixed size,
so the vectors fit every task. A document is the mean of its words, which a two-layer network turns
into a probability, calibrated with a temperature.

Each piece of text between spaces is read as two words: its letters, and its shape (``Xx,`` or
``X!!``), which shows capitals, digits and signs. A piece that repeats the one before has a shape of
its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.tasks import map_batches, share_package
from encore.llm.words import PART, hash_pieces, in_chunks, joined, pieces
from encore.sources.tables import read_table

DIMENSIONS = 32
#: Signs in a word's random vector.
SIGNS = 2
SHAPES, LETTERS = 1 << 10, 1 << 14
TABLE = SHAPES + LETTERS
REPEATED = 0
#: Labelled documents that the network learns from, those with the smallest hashes of their ids.
TRAINING_ROWS = 20_000
#: Documents that score less are rejected.
ACCEPTED = 0.3

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[0x41:0x5B], _SHAPE[0x30:0x3A], _SHAPE[0x61:0x7B], _SHAPE[0x80:] = b"X9xx"
_RUNS = np.isin(np.arange(256), list(b"Xx9"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _read(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The table rows of the letters and the shapes of all pieces, and the number of pieces per text."""
    data, text_ends = joined(texts)
    starts, ends, lengths = pieces(~_SPACES[data], text_ends)
    shape = _SHAPE[data]
    letters = hash_pieces(_LOWER[data], starts, ends, _RUNS[shape])
    turns = np.diff(shape, prepend=np.uint8(0)) != 0
    turns[starts] = True
    shapes = hash_pieces(shape, starts, ends, turns | ~_RUNS[shape])
    again = np.r_[False, letters[1:] == letters[:-1]][: len(letters)]
    again[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    shape_rows = np.where(again, REPEATED, 1 + (shapes % np.uint64(SHAPES - 1)).astype(np.int64))
    return SHAPES + (letters % np.uint64(LETTERS)).astype(np.int64), shape_rows, lengths


def _random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For every row of the table the places and the signs of its random vector."""
    random = np.random.default_rng(20)
    return random.integers(0, DIMENSIONS, (SIGNS, TABLE)), random.choice([-1.0, 1.0], (SIGNS, TABLE))


def word_vectors(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors for the table of words, and each word's share of all, from ``texts (text)``.

    Every task adds up a table of fixed size, and the tables are added up in a tree.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _random_vectors()
        table, uses = np.zeros(TABLE * DIMENSIONS), np.zeros(TABLE)
        for batch in batches:
            for _, texts in in_chunks(batch.column(0).cast(pa.binary()).to_pylist(), 2 * PART):
                letters, shapes, lengths = _read(texts)
                owner = np.repeat(np.arange(len(lengths)), lengths)
                left = np.flatnonzero(owner[1:] == owner[:-1])
                for words in (letters, shapes):
                    uses += np.bincount(words, minlength=TABLE)
                    for a, b in ((words[left], words[left + 1]), (words[left + 1], words[left])):
                        for place, sign in zip(places, signs):
                            table += np.bincount(a * DIMENSIONS + place[b], sign[b], TABLE * DIMENSIONS)
        yield pa.RecordBatch.from_arrays([pa.array([np.r_[table, uses].tobytes()])], names=["sums"])

    sums = map_batches(texts, add_up, "sums binary").rdd.map(lambda row: np.frombuffer(row.sums))
    total = sums.treeAggregate(np.zeros(TABLE * (DIMENSIONS + 1)), np.add, np.add, depth=3)
    table, uses = total[: TABLE * DIMENSIONS].reshape(TABLE, DIMENSIONS), total[TABLE * DIMENSIONS :]
    length = np.linalg.norm(table, axis=1, keepdims=True)
    return (table / np.maximum(length, 1)).astype(np.float32), uses / max(uses.sum(), 1)


def pool(texts: list[bytes | None], vectors: np.ndarray) -> np.ndarray:
    """Per text the mean vectors of its letters and of its shapes, and the logarithm of its length."""
    pooled = np.zeros((len(texts), 2 * DIMENSIONS + 1), np.float32)
    for first, chunk in in_chunks(texts, PART):
        letters, shapes, lengths = _read(chunk)
        ends = np.cumsum(lengths)
        for row, start, end in zip(pooled[first:], ends - lengths, ends):
            if end > start:
                row[:DIMENSIONS] = vectors[letters[start:end]].mean(0)
                row[DIMENSIONS:-1] = vectors[shapes[start:end]].mean(0)
        pooled[first : first + len(chunk), -1] = np.log1p(lengths)
    return pooled


@dataclass
class Network:
    """Two layers over scaled inputs; ``temperature`` divides the result before the logistic curve."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.layers
        return np.tanh((x - self.centre) / self.scale @ w + b) @ v + c[0]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 40, seed: int = 5) -> Network:
    """Fit the network with Adam, holding back a fifth of the rows to choose the temperature.

    Without rows every document scores 0.5; with one class only, nearly that class.
    """
    random = np.random.default_rng(seed)
    order = random.permutation(len(x))
    fit, check = order[len(x) // 5 :], order[: len(x) // 5]
    share = (y.sum() + 1) / (len(y) + 2)
    width = x.shape[1]
    layers = [random.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), np.zeros(hidden), np.array([np.log(share / (1 - share))])]
    net = Network(x[fit].mean(0) if len(fit) else np.zeros(width), x[fit].std(0) + 1e-3 if len(fit) else np.ones(width), layers)
    if len(np.unique(y)) < 2:
        return net
    layers[2][:] = random.normal(0, 0.1, hidden)
    first, second, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    scaled = (x - net.centre) / net.scale
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(fit), max(1, len(fit) // 128)):
            inputs = scaled[rows]
            inner = np.tanh(inputs @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-np.clip(inner @ layers[2] + layers[3][0], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (1 - inner**2)
            step += 1
            for p, g, m, v in zip(layers, (inputs.T @ back, back.sum(0), inner.T @ error, np.array([error.sum()])), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8) + 1e-5 * p
    if len(check):
        sign, raw = 2 * y[check] - 1, net.logits(x[check])
        net.temperature = float(min(np.geomspace(0.5, 8, 60), key=lambda t: np.logaddexp(0, -sign * raw / t).mean()))
    return net


def held_out(doc_id: Column) -> Column:
    """True for a fifth of the ids, whose labels are kept for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def quality_score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Train on ``docs`` and ``labels (doc_id, quality)``; returns the score as an expression over ``docs``.

    Word vectors come from all texts. The network learns from ``TRAINING_ROWS`` labelled documents at
    most, and never from held-out ids. Only the text enters the score, from 0 to 1 (likelier good);
    NULL scores as empty text, and any text gets a score.
    """
    spark = docs.sparkSession
    share_package(spark)
    text = F.col(text_col).cast("string")
    vectors, shares = word_vectors(docs.select(text.alias("text")))
    # Very common words say little about a document; shapes count in full.
    vectors[SHAPES:] *= (1e-3 / (1e-3 + shares[SHAPES:, None])).astype(np.float32)
    known = labels.filter(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("known_id"), "quality")
    known = known.groupBy("known_id").agg(F.min("quality").cast("long").alias("quality"))
    known = known.orderBy(F.xxhash64("known_id"), "known_id").limit(TRAINING_ROWS)

    def pool_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = pool(batch.column(1).cast(pa.binary()).to_pylist(), vectors)
            vector = pa.array([p.tobytes() for p in pooled], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), vector], names=["known_id", "quality", "pooled"])

    sample = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).join(F.broadcast(known), F.col("doc_id") == F.col("known_id"))
    schema = T.StructType([known.schema["known_id"], known.schema["quality"], T.StructField("pooled", T.BinaryType())])
    pooled = map_batches(sample.select("known_id", "text", "quality"), pool_rows, schema)
    # An id on several rows teaches once, so what reaches the driver keeps its bound.
    pooled = pooled.groupBy("known_id").agg(F.min(F.struct("pooled", "quality")).alias("row")).select("row.*")
    rows = sorted((r.pooled, r.quality) for r in pooled.collect())
    x = np.frombuffer(b"".join(p for p, _ in rows), np.float32).reshape(-1, 2 * DIMENSIONS + 1).astype(float)
    net = train(x, np.array([q for _, q in rows], float))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(net.probabilities(pool([t.encode() for t in texts], vectors)))

    return score(F.coalesce(text, F.lit("")))


def classify(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted`` (1 from ``ACCEPTED`` on).

    Repeated rows each get their row; an empty table gives no rows; other columns are not read.
    """
    scored = docs.select(F.col(id_col).alias("doc_id"), quality_score(docs, labels, id_col, text_col).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def without_poor(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that the classifier rejects; all columns stay."""
    return docs.filter(quality_score(docs, labels, id_col, text_col) >= ACCEPTED)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the folder with its quality score, learned from the folder's labels."""
    return classify(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
