"""Find licence notices in texts with a positional index of the rare words of known notices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.tasks import map_batches
from encore.llm.words import in_chunks, word_hashes
from encore.sources.tables import read_table

#: Phrases that name a licence wherever they stand, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, notice, and the phrase in it without which a text is not that notice.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0", "apache license"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution and use in source"),
    ("cc-by", "This work is licensed under CC BY 4.0", "cc by 4"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    ("cc-by-sa", "This work is licensed under CC BY-SA 4.0", "cc by sa"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "general public license"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose", "permission to use copy modify"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "permission is hereby granted"),
    ("mit", "Released under the MIT License", "mit license"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", "mozilla public license"),
]


def _hashes(text: str) -> np.ndarray:
    return word_hashes([text.encode()])[0]


def phrase_starts(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of ``phrase`` stand one after another in ``words``."""
    starts = np.flatnonzero(words[: max(0, len(words) - len(phrase) + 1)] == phrase[0])
    for i in range(1, len(phrase)):
        starts = starts[words[starts + i] == phrase[i]]
    return starts


class NoticeIndex:
    """The places of the words of each notice, from the word that the fewest documents use."""

    def __init__(self, notices: list[tuple[str, str, str]], weights: dict[int, float]) -> None:
        self.labels = [label for label, _, _ in notices]
        self.texts = [_hashes(text) for _, text, _ in notices]
        self.keys = [_hashes(phrase) for _, _, phrase in notices]
        self.weights = [np.array([weights[int(w)] for w in text]) for text in self.texts]
        self.orders = [np.argsort(-w, kind="stable").tolist() for w in self.weights]
        # A notice needs its key phrase, so a text without its rarest word is settled at once.
        self.needed = np.array([max(key.tolist(), key=lambda w: (weights[w], w)) for key in self.keys], np.uint64)

    def share(self, words: np.ndarray, notice: int) -> float:
        """The largest share of a notice, by weight, that stands in ``words`` at its relative positions.

        Rare words propose where the notice may start. A start that none of them proposed holds at
        most the words that are left, so the search ends when those cannot beat the best start.
        """
        text, weights = self.texts[notice], self.weights[notice]
        best, left = 0.0, float(weights.sum())
        for rare in self.orders[notice]:
            if left <= best:
                break
            start = np.flatnonzero(words == text[rare]) - rare
            found = np.zeros(len(start))
            for i, (word, weight) in enumerate(zip(text, weights)):
                at = start + i
                inside = (at >= 0) & (at < len(words))
                found[inside] += weight * (words[at[inside]] == word)
            best = max(best, float(found.max(initial=0.0)))
            left -= float(weights[rare])
        return best / float(weights.sum())

    def match(self, words: np.ndarray) -> dict[str, float]:
        """The best share of each label's notices among those whose key phrase stands in ``words``."""
        found: dict[str, float] = {}
        for notice in np.flatnonzero(np.isin(self.needed, words)).tolist():
            if len(phrase_starts(words, self.keys[notice])):
                label = self.labels[notice]
                found[label] = max(found.get(label, 0.0), self.share(words, notice))
        return found


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: list[tuple[str, str, str]] = NOTICES,
    threshold: float = 0.6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document with the licences that it names or quotes.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of any of ``phrases``), ``first_word`` and
    ``last_word`` (the first and last of their starts, words counted from 0), ``base_labels`` (of the
    phrases), ``labels`` (also of notices) and ``score``. Labels are distinct, sorted and joined by
    commas. A notice counts if its key phrase stands in the text and at least ``threshold`` of its
    words, weighted by rarity in the corpus, are in place, whatever other notices the text holds. ``score``
    is the best share of a notice in place, 1 if a phrase is there.

    NULL counts as empty: no words, no labels, score 0. Repeated rows each get their row; an empty
    table gives no rows; other columns are not read.
    """
    vocabulary = np.unique(np.concatenate([_hashes(text) for _, *texts in notices for text in texts]))
    text = F.col(text_col).cast("string").alias("text")

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, rows = np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            for _, texts in in_chunks(batch.column(0).cast(pa.binary()).to_pylist()):
                for words in word_hashes(texts):
                    uses += np.isin(vocabulary, words)
                rows += len(texts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(vocabulary))), pa.array(np.r_[rows, uses])], names=["word", "documents"])

    counted = map_batches(docs.select(text), count_documents, "word long, documents long").groupBy("word").agg(F.sum("documents").alias("documents"))
    uses = {r.word: r.documents for r in counted.collect()}
    weights = {int(w): float(np.log((1 + uses.get(-1, 0)) / (1 + uses.get(i, 0))) + 0.01) for i, w in enumerate(vocabulary)}

    schema = T.StructType(
        [T.StructField("doc_id", docs.schema[id_col].dataType)]
        + [T.StructField(c, T.LongType()) for c in ("n_words", "n_base", "first_word", "last_word")]
        + [T.StructField("base_labels", T.StringType()), T.StructField("labels", T.StringType()), T.StructField("score", T.DoubleType())]
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(notices, weights)
        named = [(_hashes(phrase), label) for phrase, label in phrases.items()]
        for batch in batches:
            rows = []
            for _, texts in in_chunks(batch.column(1).cast(pa.binary()).to_pylist()):
                for words in word_hashes(texts):
                    places = [(phrase_starts(words, phrase), label) for phrase, label in named]
                    base = {label for starts, label in places if len(starts)}
                    starts = np.concatenate([s for s, _ in places])
                    shares = index.match(words)
                    labels = base | {label for label, share in shares.items() if share >= threshold}
                    ends = (int(starts.min()), int(starts.max())) if base else (None, None)
                    score = 1.0 if base else max(shares.values(), default=0.0)
                    rows.append((len(words), len(starts), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), min(score, 1.0)))
            if rows:
                columns = [pa.array(c, f) for c, f in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()])]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.fieldNames())

    return map_batches(docs.select(F.col(id_col), text), scan, schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the folder with the licences that it names or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
