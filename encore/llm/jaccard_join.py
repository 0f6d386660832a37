"""Links between documents whose sets of word shingles are almost equal, without losing one.

Two sets of 90 % similarity differ in few elements. When each set is dealt into more parts than that,
one part at least is the same in both, so sets without a common part need no comparison. Sets that
common parts connect form a family. A family is cut into tiles of neighbouring sizes, and only tiles
whose sizes allow the similarity meet. There the bits in which two hashed bitmaps differ bound the
overlap from above, and pairs that pass are settled by intersecting their sorted arrays.

No pair of sets ever becomes a row: a tile returns just enough links to hold its classes together.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.components import connected_components
from encore.llm.storage import stored
from encore.llm.tasks import map_batches
from encore.llm.words import PART, in_chunks, mix, shingles, word_hashes
from encore.sources.tables import read_table

SHINGLE = 3
#: Upper ends of the size bands. Sets of 90 % similarity lie in one band or in neighbours.
BAND_ENDS = np.array([9 * 3**i // 2**i for i in range(80)])
#: Bits of a bitmap.
BITS = 1024
#: Elements of the sets in one tile, 8 bytes each.
TILE = 2_000_000
#: The wanted sets are broadcast up to this number of rows (of about 40 bytes) and shuffled beyond it.
BROADCAST_ROWS = 1_000_000

# White space ends words; A-Z count as a-z.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[0x41:0x5B] += 32
_LETTERS[0x09:0x0E] = 0x20


def part_keys(elements: np.ndarray, owner: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys ``(key, set number)`` of which any two sets of ``percent`` similarity share one.

    Sets of at most ``n`` elements with that similarity differ in ``2n (100 - percent) / (100 + percent)``
    elements at most. With one part more, one is equal in both. It could be an empty one, which says
    nothing; so sets with more than ``spare`` empty parts are dealt again, and so are their partners,
    which then have as many.
    """
    found = []
    band = np.searchsorted(BAND_ENDS, sizes)
    for up in (0, 1):
        of_band = band + up
        dealt = (sizes > 0) & (100 * sizes >= percent * (BAND_ENDS[band] + 1) if up else True)
        differ = 2 * BAND_ENDS[of_band] * (100 - percent) // (100 + percent)
        spare = differ // 16
        for deal in itertools.count():
            if not dealt.any():
                break
            parts = np.where(dealt, differ + 1 + spare, 0)
            first = np.cumsum(parts) - parts
            mine = dealt[owner]
            drawn, of = mix(mix(elements[mine]) + np.uint64(deal)), owner[mine]
            part = first[of] + ((drawn >> np.uint64(32)) * parts[of].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            sums = np.zeros(parts.sum(), np.uint64)
            np.add.at(sums, part, mix(drawn))
            filled = np.zeros(len(sums), bool)
            filled[part] = True
            of_part = np.repeat(np.arange(len(sizes)), parts)
            number = np.arange(len(sums)) - first[of_part] + (of_band[of_part] << 40) + (deal << 48)
            found.append((mix(sums + mix(number.astype(np.uint64)))[filled], of_part[filled]))
            dealt = dealt & (np.bincount(of_part[~filled], minlength=len(sizes)) > spare)
    keys, of = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in (list(zip(*found)) or ([], [])))
    order = np.argsort(of, kind="stable")
    return keys[order].view(np.int64), of[order]


def bitmaps(elements: np.ndarray, owner: np.ndarray, sets: int) -> np.ndarray:
    """For each set ``BITS`` bits, each telling whether an odd number of its elements fall on it.

    An element that only one of two sets has turns one bit, so the bitmaps of two sets differ in no
    more bits than the sets do in elements.
    """
    odd = np.bincount(owner * BITS + (elements % np.uint64(BITS)).astype(np.int64), minlength=sets * BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64).reshape(sets, -1)


def set_rows(rows: DataFrame, width: int, letters_of: np.ndarray, count_repeats: bool = False) -> DataFrame:
    """``node, family, size, elements, bits`` of ``rows (node, family, text)``: sorted 64-bit hashes and a bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in in_chunks(batch.column(2).cast(pa.binary()).to_pylist(), PART):
                elements, owner = shingles(word_hashes(texts, letters_of), width, count_repeats)
                sizes = np.bincount(owner, minlength=len(texts))
                arrays = [a.tobytes() for a in np.split(elements, np.cumsum(sizes)[:-1])]
                bits = [b.tobytes() for b in bitmaps(elements, owner, len(texts))]
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(sizes), pa.array(arrays, pa.binary()), pa.array(bits, pa.binary())],
                    names=["node", "family", "size", "elements", "bits"],
                )

    return map_batches(rows, run, "node long, family long, size long, elements binary, bits binary")


def linked_sets(elements: np.ndarray, sizes: np.ndarray, bits: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links ``(set, other sets)`` that connect whatever sets of ``percent`` similarity connect.

    The sets are in order of size and their sorted elements one after another. A set that was reached
    over a link is only compared with those not reached yet, so a group of copies costs one look at each.
    """
    starts = np.cumsum(sizes) - sizes
    left = np.arange(len(sizes))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            size = sizes[one]
            low, high = np.searchsorted(sizes[left], [-(-percent * size // 100), 100 * size // percent + 1])
            near = left[low:high]
            both = sizes[near] + size
            differ = np.bitwise_count(bits[near] ^ bits[one]).sum(axis=1, dtype=np.int64)
            may = (100 + percent) * (both - differ) >= 2 * percent * both
            near, both = near[may], both[may]
            if not len(near):
                continue
            own = elements[starts[one] : starts[one] + size]
            shared = np.concatenate([_overlaps(own, elements, starts[n], sizes[n]) for n in _slices(near, sizes[near])])
            links = near[(100 + percent) * shared >= percent * both]
            if len(links):
                yield one, links
                reached.extend(links)
                left = left[~np.isin(left, links, assume_unique=True)]


def _slices(sets: np.ndarray, sizes: np.ndarray, most: int = 1 << 18) -> list[np.ndarray]:
    """``sets`` cut into runs of about ``most`` elements."""
    return np.split(sets, np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1)


def _overlaps(own: np.ndarray, elements: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many elements each of the sets at ``starts`` shares with the sorted array ``own``."""
    ends = np.cumsum(sizes)
    others = elements[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])]
    at = np.minimum(np.searchsorted(own, others), len(own) - 1)
    return np.add.reduceat((own[at] == others).astype(np.int64), ends - sizes)


def families(placed: DataFrame) -> DataFrame:
    """``(node, family)`` of the nodes that shared keys connect, from ``placed (node, key)``."""
    shared = placed.groupBy("key").agg(F.min("node").alias("centre"), F.max("node").alias("other")).filter("centre <> other")
    links = placed.join(shared.select("key", "centre"), "key").select(F.col("node").alias("a"), F.col("centre").alias("b"))
    return connected_components(links).withColumnRenamed("root", "family")


def _tiled(sets: DataFrame) -> DataFrame:
    """``sets`` once for each meeting of two tiles that it takes part in, named by ``family, low, high``.

    A family of up to ``TILE`` elements is one tile. A larger one is laid out in order of size bands,
    where each set has a place by chance within its band, and is cut every ``TILE`` elements.
    """
    band = sum(F.when(F.col("size") > int(end), 1).otherwise(0) for end in BAND_ENDS[:40])
    banded = sets.withColumn("band", band)
    weights = banded.groupBy("family", "band").agg(F.sum("size").alias("weight"))
    order = Window.partitionBy("family").orderBy("band")
    whole = Window.partitionBy("family")
    near = order.rangeBetween(-1, 1)
    layout = (
        weights.withColumn("all", F.sum("weight").over(whole))
        .filter(F.col("all") > TILE)
        .withColumn("end", F.sum("weight").over(order))
        .withColumn("from", F.floor(F.min(F.col("end") - F.col("weight")).over(near) / TILE))
        .withColumn("to", F.floor((F.max("end").over(near) - 1) / TILE))
        .select("family", "band", "weight", "end", "from", "to")
    )
    place = F.col("end") - 1 - F.pmod(F.xxhash64("node"), F.col("weight"))
    placed = banded.join(layout, ["family", "band"], "left").withColumn("tile", F.coalesce(F.floor(place / TILE), F.lit(0)))
    other = F.explode(F.sequence(F.coalesce("from", F.lit(0)), F.coalesce("to", F.lit(0))))
    met = placed.withColumn("other", other)
    return met.select("family", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "size", "node", "elements", "bits")


def family_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all sets of ``percent`` similarity within a family of ``sets``."""
    meeting = ["family", "low", "high"]
    dealt = _tiled(sets).repartition(*meeting).sortWithinPartitions(*meeting, "size")

    def links(group: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(group)
        nodes, sizes = (table.column(c).to_numpy() for c in ("node", "size"))
        elements, bits = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint64) for c in ("elements", "bits"))
        found = [(np.full(len(to), nodes[one]), nodes[to]) for one, to in linked_sets(elements, sizes, bits.reshape(len(nodes), -1), percent)]
        a, b = map(np.concatenate, zip(*found)) if found else (nodes[:0], nodes[:0])
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, of = [], None
        for batch in batches:
            keys = np.array([batch.column(c).to_numpy() for c in meeting])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for start, end in itertools.pairwise(cuts):
                if start == end:
                    continue
                key = keys[:, start].tolist()
                if key != of and group:
                    yield links(group)
                    group = []
                of = key
                group.append(batch.slice(start, end - start))
        if group:
            yield links(group)

    return map_batches(dealt, run, "a long, b long")


def sketched(docs: DataFrame, sketch, fields: str, id_col: str, text_col: str) -> DataFrame:
    """``row, doc_id, text_hash`` and the ``fields`` that ``sketch`` makes of some UTF-8 texts, one row per document."""
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text_col).alias("text_hash"),
        F.col(text_col).cast("string").alias("text"),
    )
    schema = T.StructType([*rows.schema.fields[:3], *T.StructType.fromDDL(fields).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in in_chunks(batch.column(3).cast(pa.binary()).to_pylist(), PART):
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *sketch(texts)], names=schema.fieldNames())

    return map_batches(rows, run, schema)


def similar_classes(docs: DataFrame, sketches: DataFrame, sets_of, percent: int, id_col: str, text_col: str) -> DataFrame:
    """``(digest, first)`` for every digest in ``sketches``: the first row of its class of similar sets.

    ``sketches`` has ``row, doc_id, text_hash, digest, keys``; sets with a common key may be similar.
    ``sets_of`` turns ``(node, family, text)`` into the rows of :func:`set_rows`. ``first`` is the row
    with the smallest id: ``(doc_id, row, text_hash)``.
    """
    texts = sketches.filter("digest is not null").groupBy("digest")
    texts = texts.agg(F.min(F.struct("doc_id", "row", "text_hash")).alias("first"), F.first("keys").alias("keys"))
    texts = stored(texts.withColumn("node", F.col("first.row")), "distinct-sets")
    members = families(texts.select("node", F.explode("keys").alias("key")))
    wanted = texts.join(members, "node").select("node", "family", F.col("first.doc_id").alias("wanted_id"), F.col("first.text_hash").alias("wanted_hash"))
    wanted = stored(wanted, "family-members")
    whole = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("string").alias("text"))
    found = whole.join(
        F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted,
        F.col("doc_id").eqNullSafe(F.col("wanted_id")) & (F.col("text_hash") == F.col("wanted_hash")),
    )
    sets = stored(sets_of(found.select("node", "family", "text")), "family-sets")
    roots = connected_components(family_links(sets, percent))
    placed = stored(texts.join(roots, "node", "left").select("digest", "first", F.coalesce("root", "node").alias("root")), "set-roots")
    return stored(placed.join(placed.groupBy("root").agg(F.min("first").alias("of_class")), "root").select("digest", F.col("of_class").alias("first")), "set-classes")


def similar_documents(docs: DataFrame, percent: int = 90, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Words are what white space separates, with A-Z in lower case. A document's set holds its distinct
    runs of three words, or all its words if it has fewer. Two documents are linked if the
    intersection of their sets has at least ``percent`` (90 or more) per cent of the union's elements;
    ``component_id`` is the smallest id that links reach, its own included.

    Texts without words, NULL among them, have an empty set and no links. Repeated rows each get
    their row and are linked. An empty table gives no rows; other columns are not read.
    """
    if percent < 90:
        raise ValueError("sets can only be dealt into parts for a similarity of 90 per cent or more")

    def sketch(texts: list[bytes]) -> list[pa.Array]:
        elements, owner = shingles(word_hashes(texts, _LETTERS), SHINGLE)
        sizes = np.bincount(owner, minlength=len(texts))
        digests = [xxhash.xxh3_128_digest(a.tobytes()) if len(a) else None for a in np.split(elements, np.cumsum(sizes)[:-1])]
        keys, of = part_keys(elements, owner, sizes, percent)
        ends = np.r_[0, np.cumsum(np.bincount(of, minlength=len(texts)))]
        return [pa.array(digests, pa.binary()), pa.array(sizes), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys))]

    sketches = stored(sketched(docs, sketch, "digest binary, n_shingles long, keys array<long>", id_col, text_col), "part-keys")
    classes = similar_classes(docs, sketches, lambda rows: set_rows(rows, SHINGLE, _LETTERS), percent, id_col, text_col)
    return sketches.join(classes, "digest", "left").select("doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the folder with the component of documents that are almost equal to it."""
    return similar_documents(read_table(spark, data_dir, "documents"))
