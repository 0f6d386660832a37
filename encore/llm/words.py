"""The word rule shared by the text operators, as Spark expressions and for Arrow batches.

A word is a longest run of digits, letters a-z and characters beyond ASCII, after A-Z were put in
lower case. Other letters keep their case.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SPACE = 0x20
#: The letter that each byte of a text is read as under this rule; a space is outside words.
WORD_LETTERS = np.full(256, _SPACE, np.uint8)
for _first, _last, _lower in ((0x30, 0x39, 0), (0x61, 0x7A, 0), (0x80, 0xFF, 0), (0x41, 0x5A, 32)):
    WORD_LETTERS[_first : _last + 1] = np.arange(_first + _lower, _last + _lower + 1)

_BASE = 0x9E3779B97F4A7C15
GOLDEN = np.uint64(_BASE)
#: Bytes of text that are hashed at a time where memory matters more than speed.
PART = 256 << 10
_powers: dict[int, np.ndarray] = {}


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL."""
    split = F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS)
    return F.array_remove(split, "")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, size: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < size:
        known = _powers[base] = np.cumprod(np.r_[np.uint64(1), np.full(max(size, PART), base, np.uint64)], dtype=np.uint64)
    return known


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts with a space after each, and where each ends."""
    ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    return np.frombuffer(b" ".join(texts) + b" ", np.uint8), ends


def pieces(inside: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that are ``inside``, and the number of runs per text.

    The last byte of every text is outside.
    """
    turns = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = turns[::2], turns[1::2]
    return starts, ends, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def hash_pieces(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, counted: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each piece ``letters[start:end]``, or of its ``counted`` bytes.

    Sums of all bytes, each times a power of one odd number, give the hash of any piece by one
    subtraction and one product, without a loop over words.
    """
    size = len(letters) + 1
    powers, inverse = _powers_of(_BASE, size), _powers_of(pow(_BASE, -1, 1 << 64), size)
    if counted is None:
        terms = (letters + np.uint64(1)) * powers[: len(letters)]
        before = starts
    else:
        places = np.cumsum(counted) - counted
        terms = (letters + np.uint64(1)) * powers[places] * counted
        before = places[starts]
    sums = np.r_[np.uint64(0), np.cumsum(terms, dtype=np.uint64)]
    return mix((sums[ends] - sums[starts]) * inverse[before])


def word_hashes(texts: list[bytes], letters_of: np.ndarray = WORD_LETTERS) -> list[np.ndarray]:
    """For each UTF-8 text the hashes of its words; by default the same words as :func:`words`.

    ``letters_of`` says which letter each byte is read as; a space is outside words. A long text is
    hashed in parts cut at spaces, which takes about eight bytes for each of its words.
    """
    if len(texts) == 1 and len(texts[0]) > 2 * PART:
        return [np.concatenate([word_hashes([part], letters_of)[0] for part in _parts(texts[0])])]
    data, text_ends = joined(texts)
    letters = letters_of[data]
    starts, ends, counts = pieces(letters != _SPACE, text_ends)
    return np.split(hash_pieces(letters, starts, ends), np.cumsum(counts)[:-1])


def _parts(text: bytes) -> Iterator[bytes]:
    start = 0
    while (end := text.find(b" ", start + PART)) >= 0:
        yield text[start:end]
        start = end
    yield text[start:]


def shingles(words: list[np.ndarray], width: int, count_repeats: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``width`` words in several texts, given as word hashes: ``(element, text number)``.

    They are sorted by text and element. A text of fewer words, but not none, is one run. With
    ``count_repeats`` the second use of a run is an element of its own, so that sets hold its uses.
    """
    padded = [np.pad(w, (0, width - len(w))) if 0 < len(w) < width else w for w in words]
    owner = np.repeat(np.arange(len(words)), [len(w) for w in padded])
    if not len(owner):
        return np.zeros(0, np.uint64), owner
    flat = np.concatenate(padded).astype(np.uint64)
    last = len(flat) - width + 1
    runs = np.zeros(last, np.uint64)
    for i in range(width):
        runs = mix(runs * np.uint64(31) + flat[i : i + last] + GOLDEN)
    whole = owner[:last] == owner[width - 1 :]
    runs, owner = runs[whole], owner[:last][whole]
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    first = np.r_[True, (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])]
    if not count_repeats:
        return runs[first], owner[first]
    starts = np.flatnonzero(first)
    uses = np.arange(len(runs)) - np.repeat(starts, np.diff(np.r_[starts, len(runs)]))
    runs = mix(runs + uses.astype(np.uint64) * GOLDEN)
    order = np.lexsort((runs, owner))
    return runs[order], owner[order]


def in_chunks(texts: list[bytes | None], most: int = 2 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Some of ``texts`` at a time, at most ``most`` bytes or one text, with the number of the first; NULL is empty."""
    chunk: list[bytes] = []
    size = 0
    for i, text in enumerate(texts):
        text = text or b""
        if chunk and size + len(text) > most:
            yield i - len(chunk), chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield len(texts) - len(chunk), chunk
