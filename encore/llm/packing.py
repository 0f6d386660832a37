"""Pack tokenised documents into fixed-length training sequences.

Shortest-pack-first over the length histogram: documents are cut into pieces of at most one
sequence, only the number of pieces of each length reaches the driver, and lengths are placed
longest first, each into the packs with the most room. The placement yields patterns ("the first
1,200 pieces of length 700 go to sequences 5,000 to 6,199 at offset 1,348"), whose number depends
on the sequence length and not on the corpus. Every piece then finds its pattern by its rank among
the pieces of its length.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.storage import stored
from encore.llm.tasks import map_batches
from encore.sources.tables import read_table

PARTS_KEPT = 400_000

# Texts of these characters only, none of them an apostrophe, need no Unicode rules to be split.
_PLAIN = re.compile(r"[\x00-&(-~À-ÖØ-öø-ÿ]*")
_PLAIN_PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ\t-\r ]+")


def _byte_letters() -> dict[int, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}


class WordTokens:
    """Encodes texts word by word, remembering the token ids of words seen before.

    Gives the ids of the tokenizer for the whole text, as little-endian unsigned 32-bit integers.
    It relies on a tokenizer that lower-cases, drops white space, splits into runs of letters,
    single digits and runs of other characters, and merges bytes within those. Words repeat, which
    makes this many times faster. A text with an apostrophe (contractions are split off), a special
    token or letters beyond Latin-1 is encoded in its parts between spaces by the tokenizer itself.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        merge, letters = tokenizer.model.tokenize, _byte_letters()

        class Known(dict):
            def __missing__(self, part: str) -> bytes:
                found = self.ids(part)
                ids = struct.pack(f"<{len(found)}I", *found)
                if len(self) < PARTS_KEPT:
                    self[part] = ids
                return ids

        class Plain(Known):
            def ids(self, part: str) -> list[int]:
                spelled = part if part.isascii() and part.isprintable() else part.encode().decode("latin-1").translate(letters)
                return [t.id for t in merge(spelled)]

        class Other(Known):
            def ids(self, part: str) -> list[int]:
                return tokenizer.encode(part, add_special_tokens=False).ids

        class Spaced(dict):
            def __missing__(self, between_spaces: bytes) -> bytes:
                ids = b"".join(map(plain.__getitem__, _PLAIN_PARTS.findall(between_spaces.decode())))
                if len(self) < PARTS_KEPT:
                    self[between_spaces] = ids
                return ids

        plain = Plain()
        self.spaced, self.other = Spaced(), Other()

    def encode(self, text: str) -> bytes:
        if _PLAIN.fullmatch(text) and "<|" not in text:
            return b"".join(map(self.spaced.__getitem__, text.lower().encode().split()))
        return b"".join(map(self.other.__getitem__, text.replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=2)
def _word_tokens(tokenizer_json: str) -> WordTokens:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokens(tokenizer_json)


def cut_pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int, id_col: str, text_col: str
) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens``, and its place.

    ``task`` and ``place`` say which of the task's pieces of that length it is, from 0.
    """
    schema = T.StructType(
        [T.StructField("doc_id", docs.schema[id_col].dataType)]
        + [T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens", "task", "place")]
    )
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, task = _word_tokens(tokenizer_json), TaskContext.get().partitionId()
        placed = [0] * (capacity + 1)
        for batch in batches:
            rows: list[tuple] = []
            owners: list[int] = []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = memoryview(coder.encode(text or "") + end)
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    length = min(capacity, total - start)
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    rows.append((start, length, crc, total, task, placed[length]))
                    owners.append(i)
                    placed[length] += 1
            if rows:
                numbers = np.array(rows, np.int64)
                columns = [batch.column(0).take(pa.array(owners)), *map(pa.array, numbers.T.copy())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    return map_batches(docs.select(F.col(id_col), F.col(text_col).cast("string")), cut, schema)


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length; returns patterns.

    A pattern ``(length, rank, sequence, offset)`` puts the pieces of that length from ``rank`` on,
    up to the next pattern's rank, into consecutive sequences from ``sequence`` on, at ``offset``.
    Packs that are filled alike are kept as one run ``(-room, first sequence, count)``, so the work
    does not grow with the number of pieces.
    """
    runs: list[tuple[int, int, int]] = []
    patterns = []
    opened = 0
    for length in sorted((n for n in counts if counts[n]), reverse=True):
        rank, left = 0, counts[length]
        while left:
            if runs and -runs[0][0] >= length:
                room, first, many = heapq.heappop(runs)
                room = -room
            else:
                room, first, many = capacity, opened, left
                opened += left
            used = min(many, left)
            patterns.append((length, rank, first, capacity - room))
            if used < many:
                heapq.heappush(runs, (-room, first + used, many - used))
            if room > length:
                heapq.heappush(runs, (length - room, first, used))
            rank, left = rank + used, left - used
    return patterns


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    ``tokenizer_json`` is the content of a tokenizer file whose tokens never span white space. A
    document is its tokens and then ``end_id``. Returns one row per piece: ``doc_id``, ``start`` and
    ``length`` (its tokens in the document), ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit integers), ``doc_tokens`` (of the whole document), ``sequence_id`` and ``offset`` (where
    it lies; the pieces of a sequence follow each other without gaps from 0).

    A NULL or empty text is packed as ``end_id`` alone. Repeated rows and ids are packed once per
    row. An empty table gives no rows. Other columns are not read.
    """
    pieces = stored(cut_pieces(docs, tokenizer_json, capacity, end_id, id_col, text_col), "pieces")
    per_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("pieces"))
    histogram = {r["length"]: r["pieces"] for r in per_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    patterns = sorted(pack_histogram(histogram, capacity))
    # One sorted key for (length, rank): a length has fewer than 2^48 pieces.
    keys = np.array([(p[0] << 48) + p[1] for p in patterns], np.int64)
    places = np.array([p[1:] for p in patterns], np.int64).reshape(-1, 3)

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("task", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["task", "length"]).withColumn("rank", F.col("before") + F.col("place"))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    schema = T.StructType(
        [pieces.schema[c] for c in columns] + [T.StructField(c, T.LongType()) for c in ("sequence_id", "offset")]
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (np.asarray(batch.column(c)) for c in ("length", "rank"))
            first_rank, sequence, offset = places[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            out = [batch.column(c) for c in columns] + [pa.array(sequence + rank - first_rank), pa.array(offset.copy())]
            yield pa.RecordBatch.from_arrays(out, names=schema.fieldNames())

    return map_batches(ranked.select(*columns, "rank"), place, schema)


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences of 2,048 tokens with the lower-case word tokenizer.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; by default the folder that ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file:
        return pack_documents(docs, file.read())


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the folder, packed."""
    return pack_corpus(read_table(spark, data_dir, "documents"))
