"""Toxicity: a chain of linear classifiers over marker terms, each fed the probabilities of those before it.

Marker terms are words and word beginnings that are much more frequent in labelled toxic documents than in
clean ones. The chain's first category is the label; its second, ``severe``, marks toxic documents with many
different markers. A later classifier is trained on out-of-fold probabilities of the earlier ones, so it
learns how far to trust them.

Defined cases: a null or empty text has no markers and gets the lowest probabilities; without labels of both
classes nothing is toxic; columns named like an output play no part.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.learn import collect_features, fit_logistic, labelled_sample, sigmoid
from shiprisk.llm.texts import hash_spans, keep_texts, map_texts, mix, split_words

#: Labelled rows of each class that the chain learns from, and the number of marker terms.
SAMPLE_ROWS = 6000
MARKERS = 1024
#: Different markers from which a toxic document counts as severe.
SEVERE_MARKERS = 6
#: A document is rejected from this probability of the first category on.
TOXIC_AT = 0.3
FOLDS = 5
BEGINNINGS = (4, 5, 6)

_SIGN = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))


class Chain(NamedTuple):
    """``terms`` are sorted term hashes; ``links`` the weights and intercept of each category in order."""

    terms: np.ndarray
    links: list[tuple[np.ndarray, float]]

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probabilities, one column per category."""
        return self.follow(has_terms(texts, self.terms))

    def follow(self, x: np.ndarray) -> np.ndarray:
        found = np.zeros((len(x), 0))
        for w, b in self.links:
            found = np.column_stack((found, sigmoid(np.column_stack((x, found)) @ w + b)))
        return found


def text_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words without outer signs and of their beginnings, and the text of each."""
    w = split_words(texts, lower=True)
    starts, ends = w.starts.copy(), w.ends.copy()
    for _ in range(3):
        starts += _SIGN[w.data[starts]] & (starts < ends - 1)
        ends -= _SIGN[w.data[ends - 1]] & (starts < ends - 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(w.first))
    found, owners = [hash_spans(w.data, starts, ends)], [owner]
    for size in BEGINNINGS:
        long = ends - starts > size
        found.append(mix(hash_spans(w.data, starts[long], starts[long] + size) + np.uint64(size)))
        owners.append(owner[long])
    return np.concatenate(found), np.concatenate(owners)


def has_terms(texts: list[bytes], terms: np.ndarray) -> np.ndarray:
    """Which of the sorted ``terms`` each text has, as 0 and 1."""
    out = np.zeros((len(texts), len(terms)), np.float32)
    if len(terms):
        likely = np.zeros(1 << 20, bool)
        likely[terms >> np.uint64(44)] = True
        found, owner = text_terms(texts)
        near = likely[found >> np.uint64(44)]
        found, owner = found[near], owner[near]
        at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
        out[owner[terms[at] == found], at[terms[at] == found]] = 1
    return out


def marker_terms(sample: DataFrame, count: int = MARKERS) -> np.ndarray:
    """The terms that tell toxic sample documents best from clean ones, by document counts in each class."""

    def count_terms(batches):
        for rows in batches:
            found, owner = text_terms([t.encode() for t in rows["text"].fillna("")])
            each = pd.DataFrame({"term": found.view(np.int64), "owner": owner}).drop_duplicates()
            each["y"] = rows["y"].to_numpy()[each["owner"]]
            yield each.groupby("term", as_index=False).agg(toxic=("y", "sum"), n=("y", "size"))

    sizes = sample.agg(F.coalesce(F.sum("y"), F.lit(0)), F.count("*")).first()
    per_term = sample.select("y", "text").mapInPandas(count_terms, "term long, toxic long, n long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    lift = F.log(((F.col("toxic") + 0.5) / (sizes[0] + 1)) / ((F.col("n") - F.col("toxic") + 0.5) / (sizes[1] - sizes[0] + 1)))
    best = per_term.where("toxic >= 2").withColumn("lift", lift).where("lift > 1.5").orderBy(
        (F.col("toxic") * F.col("lift")).desc(), "term").limit(count)
    return np.sort(np.array([r["term"] for r in best.select("term").collect()], np.int64).view(np.uint64))


def fit_chain(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
              usable: Column | None = None, rows: int = SAMPLE_ROWS) -> Chain:
    sample = labelled_sample(docs, labels, label, key, rows, usable, text)
    terms = marker_terms(sample)
    if not len(terms):
        return Chain(terms, [(np.zeros(i), -10.0) for i in range(2)])
    x, toxic, _ = collect_features(sample, lambda texts: has_terms(texts, terms), len(terms))
    severe = toxic * (x.sum(axis=1) >= SEVERE_MARKERS)
    fold, links, before = np.arange(len(x)) % FOLDS, [], np.zeros((len(x), 0), np.float32)
    for y in (toxic, severe):
        seen = np.column_stack((x, before))
        links.append(fit_logistic(seen, y, l2=1e-4, steps=400))
        unseen = np.zeros((len(x), 1), np.float32)
        for k in range(FOLDS):
            w, b = fit_logistic(seen, y, l2=1e-4, steps=400, weight=fold != k)
            unseen[fold == k, 0] = sigmoid(seen[fold == k] @ w + b)
        before = np.column_stack((before, unseen))
    return Chain(terms, links)


def score_toxicity(docs: DataFrame, chain: Chain, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the probability of each category and whether the document is rejected, for every document."""

    def judge(texts):
        p = chain.score(texts)
        return [p[:, 0], p[:, 1], p[:, 0] >= TOXIC_AT]

    return map_texts(docs, [key], "toxic_score double, severe_score double, toxic boolean", judge, text)


def keep_clean(docs: DataFrame, chain: Chain, text: str = "text") -> DataFrame:
    """The documents, unchanged, that are not rejected as toxic."""
    return keep_texts(docs, lambda texts: chain.score(texts)[:, 0] < TOXIC_AT, text)
