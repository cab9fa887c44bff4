"""The language model is a distribution over words, learns from context and scores whole texts."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiprisk.llm import language_model as lm


def small_model(seed=3):
    sizes = np.zeros((lm.OWN_WORDS + lm.ENDINGS, 2))
    sizes[:200] = (50, 1)
    sizes[lm.OWN_WORDS:] = (9, 3)
    shares = lm.noise_shares(sizes)
    return lm.Model.start(*shares, seed=seed), shares


def test_symbol_probabilities_add_up_to_one_after_any_context():
    model, _ = small_model()
    everything = np.arange(lm.OWN_WORDS + lm.ENDINGS)
    for before, last in ((0, 0), (7, 130), (lm.OWN_WORDS + 2, 5)):
        found = model.score(np.full(len(everything), before), np.full(len(everything), last), everything)
        assert np.exp(found.astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_gradient_equals_finite_differences_of_the_contrastive_loss():
    model, (log_group, log_word) = small_model()
    draws = np.array([[1, 2, 3], [4, 2, 70], [1, lm.OWN_WORDS + 1, lm.OWN_WORDS + 4]])

    def loss(flat):
        p, total = lm.Model.split(flat), 0.0
        for a, b, c in draws:
            context, group = p["in"][a] @ p["far"] + p["in"][b] @ p["near"], int(lm.group_of(np.array([c]))[0])
            levels = [(p["group"] @ context + p["group_bias"], group, log_group)]
            if c < lm.OWN_WORDS:
                levels.append((p["word"][group] @ context + p["word_bias"][group], c % lm.GROUP_WORDS, log_word[group]))
            for scores, chosen, log_noise in levels:
                noise = lm.NOISE * np.exp(log_noise.astype(float))
                some = noise > 0
                odds = np.exp(scores[some])
                total -= np.log(np.exp(scores[chosen]) / (np.exp(scores[chosen]) + noise[chosen]))
                total -= (noise[some] * np.log(noise[some] / (odds + noise[some]))).sum()
        return total / len(draws)

    slope, flat = model.gradient(draws, log_group, log_word), model.flat.astype(float)
    for i in np.argsort(-np.abs(slope))[[0, 5, 50, 200]]:
        step = np.zeros(len(flat))
        step[i] = 1e-4
        assert slope[i] == pytest.approx((loss(flat + step) - loss(flat - step)) / 2e-4, rel=1e-2, abs=1e-5)


def test_every_token_is_a_training_draw(monkeypatch):
    symbols = lm.Symbols({lm.END: 0, b"a": 1, b"b": 2}, {})
    row = lm.number_tokens([b"a B a", b"", b"b"], symbols)
    every = [[0, 0, 1], [0, 1, 2], [1, 2, 1], [2, 1, 0], [0, 0, 0], [0, 0, 2], [0, 2, 0]]
    assert lm.draws_of(row, 0).tolist() == lm.draws_of(row, 1).tolist() == every
    monkeypatch.setattr(lm, "BATCH", 0)  # many draws: the rounds share them
    assert sorted(lm.draws_of(row, 0).tolist() + lm.draws_of(row, 1).tolist()) == sorted(every)


def test_words_of_one_group_differ_by_context(spark):
    # Made-up sentences: after "red" always comes "fox", after "blue" always "sea", all four equally frequent.
    docs = spark.createDataFrame([(i, "red fox blue sea " * 40) for i in range(60)] + [
        (100, "red fox blue sea " * 3), (101, "red sea blue fox " * 3)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in lm.score_texts(docs, F.col("doc_id") < 100).where("doc_id >= 100").collect()}
    assert found[100]["base_score"] == pytest.approx(found[101]["base_score"])
    assert found[100]["score"] > found[101]["score"] + 2


def test_nulls_unknown_words_and_missing_training_documents(spark):
    docs = spark.createDataFrame([(1, "a b a"), (2, None), (3, ""), (None, "new words"), (1, "a b a")], "doc_id long, text string")
    rows = lm.score_texts(docs, F.col("doc_id") == 1).collect()
    assert len(rows) == 5 and all(np.isfinite(r["score"]) and r["score"] <= 0 for r in rows)
    by_id = {r["doc_id"]: r for r in rows}
    assert (by_id[None]["n_tokens"], by_id[None]["n_known"], by_id[2]["n_tokens"], by_id[2]["train_tokens"]) == (3, 1, 1, 8)
    assert by_id[2]["score"] == by_id[3]["score"]
    untrained = lm.score_texts(docs, F.lit(False)).collect()
    assert all(r["n_known"] == r["train_tokens"] == 0 and r["score"] <= 0 for r in untrained)
    assert lm.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_gradient_keeps_scores_for_a_block_of_draws_only():
    model, shares = small_model()
    draws = np.random.default_rng(3).integers(0, 200, (1 << 15, 3))
    tracemalloc.start()
    model.gradient(draws, *shares)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1500 * len(draws)
