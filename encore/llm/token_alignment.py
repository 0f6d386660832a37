"""Align the tokens of two tokenizers over the same texts, and count which tokens end together.

A byte-level vocabulary (A) and a piece vocabulary with byte fallback (B) cut the same bytes
differently. Where a token of each ends at the same byte, both texts are cut into groups, and the two
tokens are linked. All texts of a batch are merged in lockstep: one vector holds a place in A and one a
place in B for each text, and every step moves all of them.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.storage import stored
from encore.llm.tasks import map_batches
from encore.llm.words import in_chunks
from encore.sources.tables import read_table

#: How the byte-level vocabulary splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are encoded at a time, tokens that one place of the vectors passes at most.
BLOCK, LANE = 1 << 18, 256
#: A link is one number: the id in A times this, plus the id in B.
MOST_TOKENS = 1 << 20

# A single space between other characters: no token of either vocabulary reaches across its start.
_SEAM = re.compile(r"(?<=\S) (?=\S)")


class TokenPair:
    """Both tokenizers, and the bytes of their tokens."""

    def __init__(self, ranks: bytes, pieces: bytes) -> None:
        import sentencepiece
        import tiktoken

        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = [token for token, _ in sorted(known.items(), key=lambda item: item[1])]
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        if any(" " in token.decode(errors="replace").strip(" ") for token in self.bytes_b):
            raise ValueError("the piece vocabulary has tokens that reach from one word into the next")
        # Decimal ids with what follows them in the text of groups: "," within one side, "|" after A, ";" after B.
        most = max(len(self.bytes_a), len(self.bytes_b))
        if most > MOST_TOKENS:
            raise ValueError(f"a vocabulary has more than {MOST_TOKENS} tokens")
        self.names = np.array([f"{i}{sign}".encode() for sign in ",|;" for i in range(most)])
        self.name_sizes = np.char.str_len(self.names)
        self.most = most

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids in A and B of a space and ``text``, or None if their bytes differ from that."""
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text, num_threads=1)
        whole = b" " + text.encode()
        if b"".join(map(self.bytes_a.__getitem__, a)) != whole or b"".join(map(self.bytes_b.__getitem__, b)) != whole:
            return None
        return np.array(a, np.int64), np.array(b, np.int64)


@functools.lru_cache(maxsize=2)
def _token_pair(ranks: bytes, pieces: bytes) -> TokenPair:
    return TokenPair(ranks, pieces)


def blocks(text: str) -> Iterator[str]:
    """``text`` in parts that encode like the whole, without the space between each two of them."""
    start = 0
    while len(text) - start > BLOCK and (seam := _SEAM.search(text, start + BLOCK)):
        yield text[start : seam.start()]
        start = seam.end()
    yield text[start:]


def linked_tokens(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in A and in B of all tokens that end at the same byte.

    ``ends_a`` and ``ends_b`` are the ends of the tokens of all texts, one text after another, and
    ``starts`` the places in A from which a place of the vectors is moved on, up to the next.
    """
    at_a, to_a = starts, np.r_[starts[1:], len(ends_a)]
    at_b = np.searchsorted(ends_b, np.r_[0, ends_a][starts], "right")
    to_b = np.r_[at_b[1:], len(ends_b)]
    links = []
    while True:
        left = (at_a < to_a) & (at_b < to_b)
        if not left.all():
            at_a, to_a, at_b, to_b = (x[left] for x in (at_a, to_a, at_b, to_b))
        if not len(at_a):
            break
        end_a, end_b = ends_a[at_a], ends_b[at_b]
        cut = end_a == end_b
        links.append((at_a[cut], at_b[cut]))
        at_a, at_b = at_a + (end_a <= end_b), at_b + (end_b <= end_a)
    a, b = map(np.concatenate, zip(*links)) if links else (starts[:0], starts[:0])
    return np.sort(a), np.sort(b)


def group_text(pair: TokenPair, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all groups as text, and where the text of each A token ends.

    Groups read ``a1,a2|b1;``. ``last_a`` and ``last_b`` are the places of the last tokens of each.
    """
    closes_a, closes_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    closes_a[last_a], closes_b[last_b] = True, True
    group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    names = np.empty(len(a) + len(b), np.int64)
    names[np.arange(len(a)) + np.r_[0, last_b + 1][group_a]] = a + pair.most * closes_a
    names[np.arange(len(b)) + (last_a + 1)[group_b]] = b + 2 * pair.most * closes_b
    letters = pair.names[names].view(np.uint8)
    ends = np.cumsum(pair.name_sizes[names])
    return letters[letters != 0], ends


def align(texts: list[bytes], pair: TokenPair) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """Numbers, groups and links of each of some UTF-8 texts.

    Returns ``(n_a, n_b, n_groups)`` per text, the SHA-256 of its groups, and the distinct links with
    how often each occurs, as ``text number * MOST_TOKENS ** 2 + link``.
    """
    numbers = np.zeros((len(texts), 3), np.int64)
    hashes = [hashlib.sha256() for _ in texts]
    broken: set[int] = set()
    links, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for owner, sides in _encoded(texts, pair, broken):
        (a, upto_a), (b, upto_b) = ((np.concatenate(side), np.cumsum([len(ids) for ids in side])) for side in zip(*sides))
        starts = np.concatenate([np.arange(start, end, LANE) for start, end in zip(np.r_[0, upto_a], upto_a)])
        last_a, last_b = linked_tokens(np.cumsum(pair.sizes_a[a]), np.cumsum(pair.sizes_b[b]), starts)
        letters, ends = group_text(pair, a, b, last_a, last_b)
        groups = np.diff(np.searchsorted(last_a, upto_a), prepend=0)
        start = 0
        for i, end, added in zip(owner, ends[upto_a + upto_b - 1], np.stack([np.diff(upto_a, prepend=0), np.diff(upto_b, prepend=0), groups], 1)):
            hashes[i].update(b";" if numbers[i, 2] else b"")
            hashes[i].update(letters[start : end - 1])
            numbers[i] += added
            start = end
        found = (np.repeat(owner, groups) * MOST_TOKENS + a[last_a]) * MOST_TOKENS + b[last_b]
        links, where = np.unique(np.r_[links, found], return_inverse=True)
        times = np.bincount(where, np.r_[times, np.ones(len(found), np.int64)]).astype(np.int64)
    whole = ~np.isin(np.arange(len(texts)), list(broken))
    kept = whole[links // MOST_TOKENS**2]
    digests = [h.hexdigest() if n and ok else "" for h, n, ok in zip(hashes, numbers[:, 0], whole)]
    return numbers * whole[:, None], digests, links[kept], times[kept]


def _encoded(texts: list[bytes], pair: TokenPair, broken: set[int]) -> Iterator[tuple[list[int], list[tuple[np.ndarray, np.ndarray]]]]:
    """Text numbers and encoded blocks, about ``BLOCK`` characters at a time; adds texts that do not encode to ``broken``."""
    owner, sides, waiting = [], [], 0
    for i, text in enumerate(texts):
        try:
            parts = blocks(text.decode()) if text else ()
        except UnicodeDecodeError:
            broken.add(i)
            continue
        for part in parts:
            encoded = pair.encode(part)
            if encoded is None:
                broken.add(i)
                break
            owner.append(i)
            sides.append(encoded)
            waiting += len(part)
            if waiting >= BLOCK:
                yield owner, sides
                owner, sides, waiting = [], [], 0
    if owner:
        yield owner, sides


def aligned_tokens(docs: DataFrame, ranks: bytes, pieces: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its tokens in both vocabularies, their groups, and how common its links are.

    ``ranks`` and ``pieces`` are the contents of a byte-level rank file (A) and of a piece model (B).
    A encodes a space and the text, B the text, to which it adds the space; special tokens in texts
    are plain text. Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links that are the most frequent of their B id in all documents), ``count_sum`` (over its links,
    how often all documents hold the same) and ``groups_sha256`` (of ``a1,a2|b1;a3|b2``).

    NULL and empty texts, and those whose token bytes differ from the text in either vocabulary, have
    no tokens: all numbers are 0 and the hash is empty. Repeated rows each count and get their row. An
    empty table gives no rows; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    counts = "n_a long, n_b long, n_groups long, groups_sha256 string"
    schema = T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL(f"{counts}, links array<long>, times array<long>").fields])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _token_pair(ranks, pieces)
        for batch in batches:
            for first, texts in in_chunks(batch.column(1).cast(pa.binary()).to_pylist(), BLOCK):
                numbers, digests, links, times = align(texts, pair)
                ends = pa.array(np.searchsorted(links, np.arange(len(texts) + 1) * MOST_TOKENS**2), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (links % MOST_TOKENS**2, times)]
                ids = batch.column(0).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, numbers.T.copy()), pa.array(digests), *lists], names=schema.fieldNames())

    aligned = stored(map_batches(rows, encode, schema), "aligned-tokens")
    # Of two linked tokens one ends like the other, so all documents together have fewer different
    # links than twice the bytes of both vocabularies: about a million.
    total = aligned.select(F.explode(F.arrays_zip("links", "times")).alias("l")).groupBy("l.links").agg(F.sum("l.times").alias("times"))
    table = total.orderBy("links").toArrow()
    known, frequency = (table.column(c).to_numpy() for c in ("links", "times"))
    of_b = known & (MOST_TOKENS - 1)
    highest = np.zeros(MOST_TOKENS if len(known) else 0, np.int64)
    np.maximum.at(highest, of_b, frequency)
    best = frequency == highest[of_b]
    columns = ["doc_id", "n_a", "n_b", "n_groups"]
    result = T.StructType([*[schema[c] for c in columns], *T.StructType.fromDDL("n_links long, n_best long, count_sum long, groups_sha256 string").fields])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, times = (batch.column(c).flatten().to_numpy() for c in ("links", "times"))
            at = np.searchsorted(known, links)
            ends = np.cumsum(batch.column("links").value_lengths().to_numpy())
            sums = [np.diff(np.r_[0, np.cumsum(times * of[at])][np.r_[0, ends]]) for of in (best, frequency)]
            out = [*[batch.column(c) for c in columns], batch.column("n_groups"), *map(pa.array, sums), batch.column("groups_sha256")]
            yield pa.RecordBatch.from_arrays(out, names=result.fieldNames())

    return map_batches(aligned, rate, result)


def align_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Align ``docs`` between the byte-level vocabulary of 50,000 tokens and the one of 32,000 pieces.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model``; by default the
    folder that ``TOKENIZER_DIR`` names.
    """
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return aligned_tokens(docs, (folder / "byte_bpe_50k.tiktoken").read_bytes(), (folder / "piece_bpe_32k.model").read_bytes())


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the folder, aligned."""
    return align_corpus(read_table(spark, data_dir, "documents"))
