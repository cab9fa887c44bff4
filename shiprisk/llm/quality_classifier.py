"""Quality classifier: random-indexing word vectors pooled per document, then a small numpy network.

Every word counts as two items, its hashed text and its hashed form (case, final signs, repetition of the
word before), so that words never met in training still carry their form. An item's vector is the sum of
the fixed sparse random vectors of the items around it. A document is the mean of its items' vectors; a
two-layer network turns it into a score, which a temperature fitted on held-back rows calibrates.

Defined cases: a null or empty text is the zero vector and gets the network's score for it; without labels
of both classes every score is 0.5. Only the text is ever an input of the score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame

from shiprisk.llm.learn import collect_features, fit_scale, labelled_sample, sigmoid
from shiprisk.llm.texts import hash_spans, map_texts, mix, split_words, sum_by_text

#: Labelled rows of each class that vectors and network learn from.
SAMPLE_ROWS = 4000
#: Scores from this on are predicted to be good.
GOOD_AT = 0.3
WORD_ITEMS, FORM_ITEMS, WIDTH, HIDDEN = 8192, 4096, 48, 24

_KIND = np.full(256, 4, np.uint8)  # of a byte: lower, upper, digit, beyond ASCII, other
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 0, 1, 2, 3


class Network(NamedTuple):
    """``items`` holds the first layer's output for each item, as pooling and that layer are both linear."""

    items: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    inverse_temperature: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        words, forms, first = word_items(texts)
        pooled = sum_by_text(self.items[words] + self.items[forms], first) / np.maximum(np.diff(first), 1)[:, None]
        return sigmoid(self.inverse_temperature * ((np.tanh(pooled + self.hidden_bias) * self.out).sum(axis=1) + self.out_bias))


def word_items(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text item and the form item of every word, and each text's offsets."""
    w = split_words(texts)
    h = hash_spans(w.data, w.starts, w.ends)
    last, before = w.data[w.ends - 1], w.data[np.maximum(w.ends - 2, w.starts)]
    signs = np.where(_KIND[last] == 4, last, _KIND[last]).astype(np.uint64)
    form = signs * np.uint64(64) + _KIND[before] * np.uint64(8) + _KIND[w.data[w.starts]]
    again = np.append(False, h[1:] == h[:-1])[:len(h)]
    again[w.first[:-1][np.diff(w.first) > 0]] = False
    form = form * np.uint64(2) + again
    return ((h >> np.uint64(51)).astype(np.int64), WORD_ITEMS + (mix(form + np.uint64(1)) >> np.uint64(52)).astype(np.int64),
            w.first)


def index_vectors() -> np.ndarray:
    """The fixed random vector of each item: a few entries of 1 or -1, else 0."""
    draw = np.random.default_rng(5).random((WORD_ITEMS + FORM_ITEMS, WIDTH))
    return (draw < 0.05).astype(np.float32) - (draw > 0.95)


def context_sums(texts: list[bytes]) -> np.ndarray:
    """For each item, the summed random vectors of the words beside it in its text and of its own word's other item."""
    words, forms, first = word_items(texts)
    own = index_vectors()
    pair = own[words] + own[forms]
    near, starts = pair.copy(), np.zeros(len(pair) + 1, bool)
    starts[first] = True
    joined = ~starts[1:-1, None]  # whether a word and the next are in one text
    near[1:] += pair[:-1] * joined
    near[:-1] += pair[1:] * joined
    items = np.concatenate((words, forms))
    return np.stack([np.bincount(items, np.tile(near[:, d], 2), len(own)) for d in range(WIDTH)], axis=1)


def random_index(sample: DataFrame) -> np.ndarray:
    """Unit vectors of all items, from the sample's texts. Each of its few partitions sends one matrix."""

    def run(batches):
        total = np.zeros((WORD_ITEMS + FORM_ITEMS, WIDTH))
        for texts in batches:
            total += context_sums([t.encode() for t in texts["text"].fillna("")])
        yield pd.DataFrame({"m": [total.astype(np.float32).tobytes()]})

    parts = sample.select("text").mapInPandas(run, "m binary").toPandas()["m"]
    total = sum((np.frombuffer(m, np.float32).astype(np.float64) for m in parts), np.zeros((WORD_ITEMS + FORM_ITEMS) * WIDTH))
    total = total.reshape(-1, WIDTH)
    return (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def fit_network(x: np.ndarray, y: np.ndarray, steps: int = 600, rate: float = 0.01) -> list[np.ndarray]:
    """Weights of a tanh layer and a logistic output, by full-batch Adam steps; both classes weigh the same."""
    rng = np.random.default_rng(11)
    parts = [rng.normal(0, 0.3, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1)]
    m, v = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        hidden = np.tanh(x @ parts[0] + parts[1])
        slope = (sigmoid(hidden @ parts[2] + parts[3]) - y) / len(y)
        back = slope[:, None] * parts[2] * (1 - hidden**2)
        grads = [x.T @ back + 1e-5 * parts[0], back.sum(axis=0), hidden.T @ slope + 1e-4 * parts[2], slope.sum(keepdims=True)]
        for i, g in enumerate(grads):
            m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.999 * v[i] + 0.001 * g * g
            parts[i] = parts[i] - rate * (m[i] / (1 - 0.9**step)) / (np.sqrt(v[i] / (1 - 0.999**step)) + 1e-9)
    return parts


def fit_classifier(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "quality", usable: Column | None = None, rows: int = SAMPLE_ROWS) -> Network:
    sample = labelled_sample(docs, labels, label, key, rows, usable, text)
    vectors = random_index(sample)

    def pooled(texts):
        words, forms, first = word_items(texts)
        return sum_by_text(vectors[words] + vectors[forms], first) / np.maximum(np.diff(first), 1)[:, None]

    x, y, held = collect_features(sample, pooled, WIDTH)
    if len(set(y[~held].tolist())) < 2:
        return Network(np.zeros((len(vectors), HIDDEN), np.float32), np.zeros(HIDDEN), np.zeros(HIDDEN), 0.0, 1.0)
    middle, spread = x[~held].mean(axis=0), x[~held].std(axis=0) + 1e-3
    first, bias, out, out_bias = fit_network((x[~held] - middle) / spread, y[~held])
    first = first / spread[:, None]
    bias = bias - middle @ first
    slope, _ = fit_scale(np.tanh(x[held] @ first + bias) @ out + out_bias, y[held], shift=False)
    return Network((vectors @ first).astype(np.float32), bias, out, float(out_bias[0]), slope)


def score_quality(docs: DataFrame, network: Network, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``score`` (0 to 1, higher: better) and ``predicted`` (1 from ``GOOD_AT`` on) for every document."""

    def judge(texts):
        score = network.score(texts)
        return [score, score >= GOOD_AT]

    return map_texts(docs, [key], "score double, predicted int", judge, text)
