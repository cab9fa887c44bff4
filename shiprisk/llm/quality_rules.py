"""Quality rules: exact counts of repetition and symbols, then a hashed n-gram classifier at a fixed threshold.

The classifier is a logistic regression on the shares of hashed character 3-grams and of hashed words and
word pairs. It learns from a bounded sample of labelled rows, is calibrated on a held-back fifth of them,
and scores whole texts in Arrow batches.

Defined cases: a null or empty text has zero counts and fails the base rule; a column named like an
output plays no part; without labels of both classes the classifier keeps everything the base rule keeps.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from shiprisk.llm.learn import collect_features, fit_logistic, fit_scale, labelled_sample, sigmoid
from shiprisk.llm.texts import hash_ngrams, hash_spans, keep_texts, map_texts, mix, split_words, sum_by_text

#: Labelled rows of each class that the classifier learns from.
SAMPLE_ROWS = 3000
#: A text is kept when its calibrated probability of good quality reaches this.
KEEP_AT = 0.3
MIN_WORDS = 50
CHAR_BUCKETS = WORD_BUCKETS = 2048
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


class NgramModel(NamedTuple):
    chars: np.ndarray
    words: np.ndarray
    intercept: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality of each text."""
        (c, c_first), (w, w_first) = ngram_buckets(texts)
        z = self.intercept + sum(sum_by_text(table[ids], first) / np.maximum(np.diff(first), 1)
                                 for table, ids, first in ((self.chars, c, c_first), (self.words, w, w_first)))
        return sigmoid(z)


def ngram_buckets(texts: list[bytes]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Buckets of the character 3-grams (on UTF-8 bytes) and of the words and word pairs, with each text's offsets.

    No n-gram runs on into the next text: at a text's end, spaces stand for the missing characters and 0 for the missing word.
    """
    w = split_words(texts)
    d = np.append(w.data, np.uint8([0x20, 0x20])).astype(np.uint32)
    second, third = d[1:-1].copy(), d[2:].copy()
    ends = w.begins[1:] - 1
    second[ends] = third[ends] = 0x20
    third[np.maximum(ends - 1, 0)] = 0x20
    codes = (d[:-2] | (second << 8) | (third << 16)) * np.uint32(2654435761)
    one = hash_spans(w.data, w.starts, w.ends)
    after = np.append(one[1:], np.uint64(0))[:len(one)]
    after[w.first[1:][np.diff(w.first) > 0] - 1] = 0
    both = np.empty(2 * len(one), np.uint64)  # each word, then the pair it begins
    both[0::2], both[1::2] = one, mix(one * np.uint64(3) + after)
    return (codes >> np.uint32(21), w.begins), (both >> np.uint64(53), 2 * w.first)


def ngram_shares(texts: list[bytes]) -> np.ndarray:
    """The share of each bucket among a text's n-grams, in percent, one row per text."""
    out = np.zeros((len(texts), CHAR_BUCKETS + WORD_BUCKETS), np.float32)
    for at, size, (ids, first) in zip((0, CHAR_BUCKETS), (CHAR_BUCKETS, WORD_BUCKETS), ngram_buckets(texts)):
        for k in range(len(texts)):
            own = ids[first[k]:first[k + 1]].astype(np.int64)
            out[k, at:at + size] = 100 * np.bincount(own, minlength=size) / max(len(own), 1)
    return out


def fit_ngram_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    label: str = "quality", usable: Column | None = None, rows: int = SAMPLE_ROWS) -> NgramModel:
    sample = labelled_sample(docs, labels, label, key, rows, usable, text)
    x, y, held = collect_features(sample, ngram_shares, CHAR_BUCKETS + WORD_BUCKETS)
    if len(set(y[~held].tolist())) < 2:
        return NgramModel(np.zeros(CHAR_BUCKETS, np.float32), np.zeros(WORD_BUCKETS, np.float32), 10.0)
    x, y, late, late_y = x[~held], y[~held], x[held], y[held]
    # In place and without temporaries, as this is the driver's largest array.
    spread = np.sqrt(np.maximum(np.einsum("ij,ij->j", x, x) / len(x) - x.mean(axis=0)**2, 0)) + np.float32(0.02)
    x /= spread
    w, b = fit_logistic(x, y)
    slope, shift = fit_scale((late / spread) @ w + b, late_y)
    w = 100 * slope * w / spread
    return NgramModel(w[:CHAR_BUCKETS], w[CHAR_BUCKETS:], slope * b + shift)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window which the text has at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    found = Counter(windows)
    hit = np.array([found[x] > 1 for x in windows] + [False, False])
    return int((hit | np.roll(hit, 1) | np.roll(hit, 2)).sum()) if windows else 0


def base_counts(texts: list[bytes]) -> list[np.ndarray]:
    """The columns ``COUNTS`` for each text."""
    w = split_words(texts)
    n = np.diff(w.first)
    chars = ((w.data & 0xC0) != 0x80) & (w.data != 0x20) & ((w.data < 0x09) | (w.data > 0x0D))
    # Equal windows have equal hashes, so only texts with a repeated hash need the exact count.
    grams, first = hash_ngrams(hash_spans(w.data, w.starts, w.ends), w.first, 3)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    own = mix(grams + owner.astype(np.uint64))
    ordered = np.sort(own)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    repeats, lines = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    if len(twice):
        for k in np.unique(owner[np.isin(own, twice)]):
            repeats[k] = repeated_words(texts[k].split())
    for k, t in enumerate(texts):
        if b"\n" in t:
            full = [x for x in t.split(b"\n") if x and not x.isspace()]
            lines[k] = len(full) - len(set(full))
    failed = (n < MIN_WORDS) | (100 * repeats > 50 * n)
    return [n, sum_by_text(chars, w.begins), sum_by_text(_SYMBOLS[w.data], w.begins), lines, repeats, failed]


def apply_rules(docs: DataFrame, model: NgramModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the base counts, ``kept`` and the classifier's ``quality_score`` for every document."""

    def judge(texts):
        counts, score = base_counts(texts), model.score(texts)
        return [*counts, ~counts[-1] & (score >= KEEP_AT), score]

    return map_texts(docs, [key], f"{COUNTS}, kept boolean, quality_score double", judge, text)


def keep_good(docs: DataFrame, model: NgramModel, text: str = "text") -> DataFrame:
    """The documents, unchanged, that pass the base rule and the classifier."""
    return keep_texts(docs, lambda texts: ~base_counts(texts)[-1] & (model.score(texts) >= KEEP_AT), text)
