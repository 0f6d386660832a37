"""Exact nearest neighbours of binary codes in Hamming distance, by incremental multi-index hashing.

A vector's code holds the sign of each of its values. Codes are cut into segments, each with its own
index. A search looks up codes that differ in at most ``r`` bits of a segment and lets ``r`` grow
until no code that was missed can be nearer than the k-th found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.storage import stored
from encore.llm.tasks import map_batches
from encore.sources.tables import read_table

#: Queries that are searched together; they are sent to every task, in 8 bytes and their code each.
QUERIES_TOGETHER = 4096
#: Codes that a task indexes at a time.
CODES_TOGETHER = 1 << 18


class MultiIndex:
    """Codes, as rows of 16-bit segments, sorted by each segment."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.tables = []
        for segment in codes.T:
            order = np.argsort(segment, kind="stable")
            values, starts = np.unique(segment[order], return_index=True)
            self.tables.append((order, values, starts, np.diff(np.r_[starts, len(order)])))

    def nearest(self, query: np.ndarray, k: int, within: int) -> tuple[np.ndarray, np.ndarray]:
        """All rows at most as far as the k-th nearest, and ``within``, with their distances."""
        apart = [np.bitwise_count(values ^ q) for (_, values, _, _), q in zip(self.tables, query)]
        distance = np.full(len(self.codes), 255 * len(query), np.int32)
        per_distance = np.zeros(16 * len(query) + 1, np.int64)
        bound = within
        for radius in range(17):
            for j, (order, _, starts, sizes) in enumerate(self.tables):
                if bound < radius * len(query) + j:
                    rows = np.flatnonzero(distance <= bound)
                    return rows, distance[rows]
                hit = np.flatnonzero(apart[j] == radius)
                if len(hit):
                    first = np.repeat(starts[hit] - np.cumsum(sizes[hit]) + sizes[hit], sizes[hit])
                    rows = order[first + np.arange(len(first))]
                    rows = rows[distance[rows] == 255 * len(query)]
                    distance[rows] = np.bitwise_count(self.codes[rows] ^ query).sum(1)
                    per_distance += np.bincount(distance[rows], minlength=len(per_distance))
                    reached = np.searchsorted(np.cumsum(per_distance), k)
                    bound = min(bound, int(reached))
        rows = np.flatnonzero(distance <= bound)
        return rows, distance[rows]


def binary_codes(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, code)``: a bit for each value above 0, filled up to 16 bits; rows without a vector are left out."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>").alias("vector")).filter("id is not null and size(vector) > 0")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = []
            for vector in batch.column(1):
                bits = np.packbits(vector.values.to_numpy(zero_copy_only=False) > 0).tobytes()
                codes.append(bits + b"\0" * (len(bits) % 2))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.binary())], names=["id", "code"])

    return map_batches(rows, encode, T.StructType([rows.schema["id"], T.StructField("code", T.BinaryType())]))


def _search(codes: DataFrame, queries: list[tuple], k: int) -> DataFrame:
    """The ``k`` nearest of each task's codes for each of the ``queries (id, code)``."""
    kind = codes.schema["id"].dataType
    schema = T.StructType([T.StructField("query_id", kind), T.StructField("neighbour_id", kind), T.StructField("distance", T.IntegerType())])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= CODES_TOGETHER:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
        if rows:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple]] = {}
        for block in blocks(batches):
            ids, texts = np.array(block.column("id").to_pylist()), block.column("code").to_pylist()
            lengths = np.array([len(t) for t in texts])
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                index = MultiIndex(np.frombuffer(b"".join(texts[r] for r in rows), np.uint16).reshape(len(rows), -1))
                for q, (_, code) in enumerate(queries):
                    if len(code) == length:
                        known = best.get(q, [])
                        near, distance = index.nearest(np.frombuffer(code, np.uint16), k, known[-1][0] if len(known) == k else 8 * length)
                        first = np.lexsort((ids[rows[near]], distance))[:k]
                        best[q] = sorted(known + list(zip(distance[first].tolist(), ids[rows[near[first]]].tolist())))[:k]
        found = [(queries[q][0], other, distance) for q, near in best.items() for distance, other in near]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=schema.fieldNames()).cast(pa.schema(
                [(f.name, pa.int32() if f.name == "distance" else batch_type) for f, batch_type in zip(schema.fields, [block.schema.field("id").type] * 3)]
            ))

    return map_batches(codes, run, schema)


def nearest_codes(vectors: DataFrame, queries: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of every row for which ``queries`` (over ``id``) is true.

    Returns ``query_id, rank`` (from 1), ``neighbour_id, distance`` (bits that differ). All rows are
    searched, the query itself too. Ties go to the smaller id. The result is exact for the codes.
    Queries are searched in blocks, so their number is not bounded.

    Rows with a NULL id or a NULL or empty vector are neither queries nor neighbours. Vectors only
    meet others of their length; a value that is NaN or NULL counts as not above 0. A query whose
    table has fewer than ``k`` rows gets them all. Repeated rows are neighbours each, and a repeated
    query is answered once.
    """
    codes = stored(binary_codes(vectors, id_col, vector_col), "codes")
    asked = codes.filter(queries).groupBy("id").agg(F.min("code").alias("code"))
    blocks = -(-asked.count() // (QUERIES_TOGETHER // 2)) or 1
    found = None
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        part = _search(codes, sorted((r.id, bytes(r.code)) for r in rows), k)
        found = part if found is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbour_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "neighbour_id", "distance")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest of all embeddings for every one whose id is divisible by 50."""
    return nearest_codes(read_table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0)
