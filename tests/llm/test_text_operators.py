"""Each operator on small rows, against a plain computation of the same result."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest

from encore.llm import decontamination, license_scan, line_dedup, near_dedup, packing, quality, sharding
from encore.llm.words import word_hashes
from tests.compare import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, row string, words string, cut string"


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up(seed: int, n: int, vocabulary: int = 400) -> str:
    """Random words, invented for the tests."""
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}é" for _ in range(n))


def documents(spark, texts: list[str | None], ids: list[int | None] | None = None):
    """Documents with extra columns whose names the operators also use inside."""
    ids = ids or list(range(len(texts)))
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in zip(ids, texts)], DOCS)


def test_word_hashes_follow_the_word_rule():
    texts = ["Hello, WORLD hello", "", "Ünï-cødé É x\x00y 9a\x7f", "日本語 a"]
    found = word_hashes([t.encode() for t in texts])
    assert [len(f) for f in found] == [len(words(t)) for t in texts]
    seen: dict[str, int] = {}
    for text, hashes in zip(texts, found):
        for word, value in zip(words(text), hashes.tolist()):
            assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [None, "", "It's İ ΣΑΣ <|endoftext|> ½ a...b", "plain É words, 12!", "same", "same"] + [made_up(i, 150 * i) for i in range(12)]
    rows = packing.pack_documents(documents(spark, texts), open(path, encoding="utf-8").read(), capacity=64).collect()
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    at = dict.fromkeys(ids, 0)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert (r.start, r.doc_tokens) == (at[r.doc_id], len(ids[r.doc_id]))
        assert zlib.crc32(np.array(piece, "<u4").tobytes()) == r.ids_crc32
        at[r.doc_id] += r.length
    assert at == {i: len(x) for i, x in ids.items()}
    used = 0
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in group:
            assert r.offset == end
            end += r.length
        assert end <= 64
        used += 1
    assert used <= 1.1 * sum(at.values()) / 64 + 1
    assert packing.pack_corpus(documents(spark, [])).count() == 0


def test_packing_places_every_piece_once():
    counts = {n: (n * 37) % 11 for n in range(1, 101)}
    fill: dict[int, list[tuple[int, int]]] = {}
    patterns = packing.pack_histogram(counts, 100)
    for length, group in itertools.groupby(patterns, key=lambda p: p[0]):
        group = list(group)
        for (_, rank, sequence, offset), end in zip(group, [p[1] for p in group[1:]] + [counts[length]]):
            for i in range(end - rank):
                fill.setdefault(sequence + i, []).append((offset, length))
    assert sum(len(f) for f in fill.values()) == sum(counts.values())
    for pieces in fill.values():
        ends = [o + n for o, n in sorted(pieces)]
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 100


def brute_contamination(text, items):
    found, hit, ids = words(text), set(), set()
    for item, body in items:
        body = words(body)
        width = min(10, len(body))
        windows = {tuple(body[i : i + width]) for i in range(len(body) - width + 1)} if body else set()
        for i in range(len(found) - width + 1):
            if tuple(found[i : i + width]) in windows:
                hit.update(range(i, i + width))
                ids.add(str(item))
    return len(found), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)


def test_contamination_equals_brute_force(spark):
    items = [(i, made_up(i, 10 + 3 * i)) for i in range(12)] + [(20, "short one here"), (21, None), (22, ""), (23, "the the the"), (0, made_up(0, 10))]
    texts = [None, "", "the the the the", "a Short, ONE here! short one", made_up(3, 19), "!!"]
    for i in range(12):
        body = made_up(i, 10 + 3 * i).split()
        texts.append(" ".join([made_up(50 + i, 20), *body[i % 3 : 8 + 2 * i], made_up(90 + i, 5), *body[:12]]))
    texts.append(texts[-1])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts, [*range(len(texts) - 1), len(texts) - 2])
    got = sorted(tuple(r)[:6] for r in decontamination.contamination(docs, benchmark).collect())
    ids = [r.doc_id for r in docs.collect()]
    assert got == sorted((i, *brute_contamination(t, items)) for i, t in zip(ids, texts))
    kept = decontamination.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(g[0] for g in got if not g[5])
    assert decontamination.contamination(docs, benchmark.limit(0)).filter("contaminated").isEmpty()
    assert decontamination.contamination(docs.limit(0), benchmark).isEmpty()


def test_near_copies_are_found_whichever_words_changed(spark):
    item = [f"item{i}" for i in range(10)]
    changed = [set(c) for n in (1, 2) for c in itertools.combinations(range(10), n)]
    copies = [" ".join(["before", *["other" if i in c else w for i, w in enumerate(item)], "after"]) for c in changed]
    # Of the words of the other item, the corpus lacks "gone".
    texts = [*copies, " ".join(item), "a b c d e f g h i", "nothing of it", None]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "a b c d gone e f g h i")], "item_id long, text string")
    rows = decontamination.contamination(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [r.near_items for r in rows] == [["7"]] * len(copies) + [[], ["8"], [], []]
    assert [r.n_near > 0 for r in rows] == [bool(r.near_items) for r in rows]
    assert [r.doc_id for r in rows if r.contaminated] == [len(copies)]


def brute_line_dedup(texts):
    """Later copies of three-line windows and of long passages go; ``texts`` are in order of id."""
    first, cuts = {}, {}
    for i, text in enumerate(texts):
        lines = [(n, x.strip(" ")) for n, x in enumerate((text or "").split("\n")) if x.strip(" ")]
        windows = [lines[k : k + 3] for k in range(len(lines) - 2)] + [[x] for x in lines if x[1].count(" ") >= 49]
        sizes = [x.count(" ") + 1 for _, x in lines]
        windows += [lines[k : k + 2] for k in range(len(lines) - 1) if max(sizes[k : k + 2]) < 50 <= sum(sizes[k : k + 2])]
        for window in windows:
            place = (i, window[0][0])
            if first.setdefault(tuple(x for _, x in window), place) != place:
                cuts.setdefault(i, set()).update(n for n, _ in window)
    return [None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if n not in cuts.get(i, ())) for i, t in enumerate(texts)]


def test_line_dedup_equals_brute_force(spark):
    lines = [made_up(i, 4) for i in range(40)]
    long = made_up(7, 60)
    texts = [None, "", "\n\n\n\n", "\n".join(lines[:9]), "x\n" + "\n".join(lines[3:7]) + " \n\ny\n", "\n".join(lines[:2]), "same\n" * 6, long + "\nz", "q\n" + long]
    r = random.Random(4)
    texts += ["\n".join(lines[(a := r.randrange(30)) : a + r.randrange(1, 9)] + [made_up(i, 3)]) for i in range(25)]
    docs = documents(spark, texts)
    result = line_dedup.without_repeated_lines(docs)
    assert result.columns == docs.columns
    assert [x.text for x in sorted(result.collect(), key=lambda x: x.doc_id)] == brute_line_dedup(texts)
    assert line_dedup.without_repeated_lines(docs.limit(0)).isEmpty()


def test_a_long_passage_on_two_lines_is_found_between_other_neighbours(spark):
    a, b, c = made_up(1, 30), made_up(2, 20), made_up(3, 19)
    texts = [f"one\n{a}\n{b}\ntwo", f"three\n{a}\n\n {b}\nfour", f"{a}\n{b}", f"five\n{a}\n{c}\nsix", f"seven\n{a}\n{c}\neight"]
    got = [r.text for r in line_dedup.without_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got == [texts[0], "three\n\nfour", "", *texts[3:]]
    assert got == brute_line_dedup(texts)


def test_near_duplicates_link_what_is_similar(spark):
    base = made_up(1, 300, 10**6).split()
    def edited(n, seed):
        r, copy = random.Random(seed), list(base)
        for k in range(n):
            copy[r.randrange(300)] = f"new{seed}x{k}"
        return " ".join(copy)
    texts = [" ".join(base), " ".join(base).upper().replace("É", "é"), *[edited(4, s) for s in range(30)], None, "", "!!", "!!", "a b", "a  B", made_up(2, 300, 10**6)]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else {t or ""} for t in texts]
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            label = [label[a] if x == label[b] else x for x in label]
    want = {}
    for i, x in enumerate(label):
        want.setdefault(x, set()).add(i)
    docs = documents(spark, texts)
    got: dict[int, set[int]] = {}
    rows = near_dedup.near_duplicates(docs).collect()
    for r in rows:
        got.setdefault(r.class_id, set()).add(r.doc_id)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))
    assert sum(r.kept for r in rows) == len(got)
    kept = near_dedup.without_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns and kept.count() == len(got)
    assert near_dedup.near_duplicates(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("similarity", [0.3, 0.8])
def test_dart_signatures_estimate_similarity(similarity):
    shared = round(2000 * similarity / (1 + similarity))
    sizes = [shared + (2000 - shared) // 2] * 2
    agree = []
    for trial in range(20):
        a = np.arange(sizes[0], dtype=np.uint64) + np.uint64(trial * 10**6)
        b = np.r_[a[:shared], a[shared:] + np.uint64(500_000)]
        table = near_dedup.dart_signatures(near_dedup.mix(np.r_[a, b]), np.repeat([0, 1], sizes), 2)
        agree.append((table[0] == table[1]).mean())
    assert abs(np.mean(agree) - shared / (2 * sizes[0] - shared)) < 0.04


def test_shards_fit_and_hold_every_row(spark, tmp_path):
    texts = [None, "", "x" * 5000] + ["y" * 100] * 300
    ids = [0, 1, 2] + [7] * 200 + list(range(10, 110))
    docs = documents(spark, texts, ids)
    rows = sharding.document_shards(docs, max_bytes=1000).collect()
    assert sorted(r.doc_id for r in rows) == sorted(ids)
    sizes: dict[str, list[int]] = {}
    for r in rows:
        assert len(r.shard) == r.depth
        sizes.setdefault(r.shard, []).append(r.bytes)
    assert all(sum(s) <= 1000 or len(s) == 1 for s in sizes.values())
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    assert sharding.document_shards(docs.limit(0)).isEmpty()
    sharding.write_shards(docs, str(tmp_path / "shards"), max_bytes=1000)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(texts)


def test_quality_is_learned_and_held_out(spark):
    folder = data_dir("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality.document_quality(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = scored.filter("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 40 and np.mean([r.predicted == r.quality for r in rows]) >= 0.95
    odd = quality.classify(documents(spark, [None, "", "a"]), labels.limit(0)).collect()
    assert [r.score for r in odd] == [0.5] * 3
    assert quality.classify(documents(spark, []), labels).isEmpty()


def test_licenses_equal_brute_force(spark):
    texts = [None, "", "MIT-License and the mit license", "GNU General Public License! apache  license", "Licensed under CC BY-NC 4.0.", "by nc", "permission is hereby granted"]
    texts += [license_scan.NOTICES[1][1] + " x", "mit"] + [made_up(i, 50) for i in range(20)]
    rows = sorted(license_scan.scan_licenses(documents(spark, texts)).collect(), key=lambda r: r.doc_id)
    for r, text in zip(rows, texts, strict=True):
        w, starts, labels = words(text), [], set()
        for phrase, label in license_scan.PHRASES.items():
            p = phrase.split()
            at = [i for i in range(len(w)) if w[i : i + len(p)] == p]
            starts += at
            labels |= {label} if at else set()
        assert (r.n_words, r.n_base, r.base_labels) == (len(w), len(starts), ",".join(sorted(labels)))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert [r.labels for r in rows[4:8]] == ["cc-by-nc", "", "", "bsd"]
    assert license_scan.scan_licenses(documents(spark, [])).isEmpty()


def test_every_notice_of_a_text_is_found(spark):
    notices = [text for _, text, _ in license_scan.NOTICES]
    bsd, by_nc = notices[1], notices[3]
    # The words of the second notice are common here, so all words of the first are rarer.
    texts = [f"{bsd}. {by_nc}.", "\n\n".join(notices)] + ["licensed under cc by nc 4 0 " + made_up(i, 20) for i in range(20)]
    labels = {r.doc_id: r.labels for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert labels[0] == "bsd,cc-by-nc"
    assert labels[1] == ",".join(sorted({label for label, _, _ in license_scan.NOTICES}))
