"""Token alignment, filter audit and set similarity on small rows, against plain computations."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from encore.llm import filter_audit, jaccard_join, token_alignment
from encore.llm.words import PART, word_hashes
from tests.llm.test_text_operators import documents, made_up

# White space that separates words here; other Unicode spaces do not.
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tokenizers():
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def brute_alignment(text: str | None, tokenizers) -> tuple[int, int, list[tuple[list[int], list[int]]]]:
    """Groups of ids, found with the ends of all tokens of both sides."""
    if not text or "▁" in text:
        return 0, 0, []
    a, b = tokenizers
    encoded, whole = a.encode(" " + text, add_special_tokens=False), " " + text
    letters = {c: i for i, c in enumerate([*map(chr, range(33, 127)), *map(chr, range(161, 173)), *map(chr, range(174, 256)), *map(chr, range(256, 324))])}
    sizes_a = [sum(c in letters for c in t) for t in encoded.tokens]
    ids_b = b.encode(text)
    sizes_b = [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in ids_b]
    ends_a, ends_b = (list(itertools.accumulate(s)) for s in (sizes_a, sizes_b))
    assert ends_a[-1] == ends_b[-1] == len(whole.encode())
    groups, i, j = [], 0, 0
    for cut in sorted(set(ends_a) & set(ends_b)):
        x, y = ends_a.index(cut) + 1, ends_b.index(cut) + 1
        groups.append((encoded.ids[i:x], ids_b[j:y]))
        i, j = x, y
    return len(ends_a), len(ends_b), groups


def groups_hash(groups) -> str:
    text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
    return hashlib.sha256(text.encode()).hexdigest() if groups else ""


ODD_TEXTS = [None, "", " ", "a", "<|endoftext|> <s>x</s>", "a ▁ b", "two  spaces\n\n\tand\r\nlines ", "日本語 ﬁ① 👩‍👩‍👧 \x00", "it's We'll 12345 ...!!", "q" * 700, "same text", "same text"]


def test_alignment_equals_brute_force(spark, tokenizers):
    texts = ODD_TEXTS + [made_up(i, 40) for i in range(12)]
    want = [brute_alignment(t, tokenizers) for t in texts]
    counts = Counter((a[-1], b[-1]) for _, _, groups in want for a, b in groups)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    rows = token_alignment.align_corpus(documents(spark, texts)).orderBy("doc_id").collect()
    for row, (n_a, n_b, groups) in zip(rows, want, strict=True):
        links = [(a[-1], b[-1]) for a, b in groups]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_a, n_b, len(groups), len(groups)), texts[row.doc_id]
        assert row.n_best == sum(counts[x] == best[x[1]] for x in links)
        assert row.count_sum == sum(counts[x] for x in links)
        assert row.groups_sha256 == groups_hash(groups)
    assert token_alignment.align_corpus(documents(spark, [])).isEmpty()


def test_long_texts_align_like_short_ones(tokenizers, monkeypatch):
    texts = [" ".join([made_up(1, 300), "two  spaces ", "\n", "x" * 90, made_up(2, 200)]), made_up(3, 5), " ".join([made_up(4, 300), "▁"]), "end"]
    folder = os.environ["TOKENIZER_DIR"]
    read = lambda name: open(f"{folder}/{name}", "rb").read()
    pair = token_alignment.TokenPair(read("byte_bpe_50k.tiktoken"), read("piece_bpe_32k.model"))
    monkeypatch.setattr(token_alignment, "BLOCK", 50)
    monkeypatch.setattr(token_alignment, "LANE", 7)
    numbers, hashes, links, times = token_alignment.align([t.encode() for t in texts] + [b"\xff bad"], pair)
    for i, text in enumerate(texts):
        n_a, n_b, groups = brute_alignment(text, tokenizers)
        assert (numbers[i].tolist(), hashes[i]) == ([n_a, n_b, len(groups)], groups_hash(groups))
        assert times[links // token_alignment.MOST_TOKENS**2 == i].sum() == len(groups)
    assert numbers[-1].tolist() == [0, 0, 0] and hashes[-1] == ""


def brute_audit(rows, labels):
    """Every order of the filters, applied one after another to each part's documents."""
    fails = {}
    for k, (i, text, _) in enumerate(rows):
        text = text or ""
        words = WORDS.findall(text)
        fails[k] = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(set(text) & set("#$%&*|")),
            "E": any(j is not None and i is not None and j < i and (other or "") == text for j, other, _ in rows),
        }
    found = {}
    for part in {p or "" for _, _, p in rows}:
        mine = [k for k, r in enumerate(rows) if (r[2] or "") == part]
        total = Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            left = set(mine)
            for step, letter in enumerate(order, 1):
                gone = {k for k in left if fails[k][letter]}
                failing = {k for k in mine if fails[k][letter]}
                lost = [sum(labels.get(rows[k][0], (0, 0))[mark] == 1 for k in gone) for mark in (0, 1)]
                alone = sum(sum(fails[k].values()) == 1 for k in failing)
                left -= gone
                total[letter] += len(gone)
                found[part, order, step] = [len(left), len(gone), len(failing - left - gone), alone, *lost]
        for order, step in [key[1:] for key in found if key[0] == part]:
            found[part, order, step].append(total[order[step - 1]])
    return found


def test_filter_audit_equals_brute_force(spark):
    r = random.Random(3)
    long = [made_up(i, 210, 4000) for i in range(6)]
    few = " ".join(["again and"] * 150)
    texts = [None, "", *long, *long[:3], few, few + " X" * 90, long[0] + " #", long[1] + "\t\n x", long[2].upper(), "short", "short", "short $ OH", long[0]]
    rows = [(i, t, r.choice(["en", "de", None, ""])) for i, t in enumerate(texts)] * 2 + [(None, long[0], "en")]
    labels = {i: (r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, len(texts), 2)}
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, lang string, part string, failed int")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    got = {tuple(row[:3]): list(row[3:]) for row in filter_audit.audit_filters(docs, marks).collect()}
    assert got == brute_audit(rows, labels)
    assert filter_audit.audit_filters(docs.limit(0), marks).isEmpty()


def test_a_frequent_text_is_found_in_all_places(spark):
    rows = spark.createDataFrame([(i, "p", 1, "x" if i % 9 else "y") for i in range(3000)], "doc_id long, part string, hash long, text string")
    # All rows share one hash although there are two texts.
    assert sorted(r.doc_id for r in filter_audit.copies(rows, rows.select("hash")).collect()) == [i for i in range(3000) if i > 1]


def brute_components(texts, percent=90):
    sets = []
    for text in texts:
        w = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set())
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            label = [label[a] if x == label[b] else x for x in label]
    return [(len(s), min(i for i, x in enumerate(label) if x == label[k])) for k, s in enumerate(sets)]


def edited(words: list[str], seed: int, changes: int) -> str:
    r, copy = random.Random(seed), list(words)
    for k in range(changes):
        copy[r.randrange(len(copy))] = f"new{seed}x{k}"
    return " ".join(copy)


def test_components_equal_brute_force(spark):
    texts = [None, "", "  \n", "a b", "A  B", "a b c", "a b c d", " ", "same " * 9, "same " * 5]
    for size in (8, 11, 12, 20, 35, 90, 400):
        base = made_up(size, size, 10**6).split()
        texts += [edited(base, s, s % (size // 25 + 3)) for s in range(14)] + [" ".join(base[: size - size // 12]), " ".join(base)]
    docs = documents(spark, texts)
    rows = jaccard_join.similar_documents(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(i, *x) for i, x in enumerate(brute_components(texts))]
    again = jaccard_join.similar_documents(docs.union(docs)).collect()
    assert Counter(map(tuple, again)) == Counter(tuple(r) for r in rows for _ in range(2))
    assert jaccard_join.similar_documents(docs.limit(0)).isEmpty()


def test_large_families_meet_tile_by_tile(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE", 700)
    base = np.arange(60, dtype=np.uint64) * np.uint64(1 << 50)
    # Pairs of sets that differ in one element, among many that share half of theirs; sizes 60 to 90.
    sets = [np.unique(np.r_[base[:30], np.arange(1000 * (i // 2), 1000 * (i // 2) + 30 + i // 4 + i % 2, dtype=np.uint64)]) for i in range(120)]
    rows = [(i, 5, len(s), bytearray(s.tobytes()), bytearray(jaccard_join.bitmaps(s, np.zeros(len(s), np.int64), 1).tobytes())) for i, s in enumerate(sets)]
    frame = spark.createDataFrame(rows, "node long, family long, size long, elements binary, bits binary")
    links = {tuple(sorted(r)) for r in jaccard_join.family_links(frame, 90).collect()}
    assert links == {(i, i + 1) for i in range(0, 120, 2)}


def test_similar_sets_share_a_key():
    r = np.random.default_rng(5)
    for size in (1, 9, 10, 14, 15, 22, 31, 150, 333, 2000):
        base = r.integers(0, 2**63, size, dtype=np.uint64)
        for gone in range(size // 10 + 1):
            other = base[gone:]
            sets = [np.sort(base), np.sort(other)]
            sizes = np.array([size, size - gone])
            keys, of = jaccard_join.part_keys(np.concatenate(sets), np.repeat([0, 1], sizes), sizes, 90)
            assert set(keys[of == 0]) & set(keys[of == 1])


def test_long_texts_hash_like_short_ones():
    text = made_up(1, 90_000).encode()
    assert len(text) > 2 * PART
    assert (word_hashes([text])[0] == np.concatenate(word_hashes(text.split(b" ")))).all()
