"""Language-model scoring: a log-bilinear neural model over words, trained with noise-contrastive estimation.

The commonest words have input and output vectors of their own and stand in groups of equal size, by count.
Each other word belongs to a group by its ending, which also gives its input vector. The two tokens before a
token predict its group and, for the commonest words, then the word within the group. Batched matrix products
over all groups and over all words of a group normalise both factors. Within a group of rare words a word has
its share of the counts of all training documents. So the factors together are a distribution over words.

Every token of the training documents is a training draw. Every round, each training task takes steps on its share of
its draws, and the tasks' parameters are averaged. All rounds together use each draw once, or more often if they are few.

The counts of the commonest words are sent to every task, up to a fixed number. Those of all other words
stay on the cluster and are joined to the documents that have them.

Defined cases: a null or empty text is its end token; a word never met in training has count 0, with a share
of its group kept for it; without training documents all words are of that kind. Repeated rows are scored and
counted each; a null key is kept, and its row is in no training set whose condition is null for it.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.texts import LOWER_BYTES, map_texts

#: Words whose counts every task holds, and distinct words that a counting task holds before it passes them on.
COMMON_WORDS = 200_000
COUNTING_WORDS = 400_000
#: Groups of words with own vectors, words in each, and groups of all other words, by their last bytes.
GROUPS, GROUP_WORDS, ENDINGS, ENDING = 64, 64, 64, 2
OWN_WORDS = GROUPS * GROUP_WORDS
#: Vector width, noise words for each true word, draws in a step, and rounds after which parameters are averaged.
WIDTH, NOISE, BATCH, ROUNDS = 24, 32, 8192, 2
#: Draws for one training task, texts whose tokens stay together, and fewest steps of a task in a round.
TASK_DRAWS, PIECE_TEXTS, LEAST_STEPS = 4_000_000, 500, 25
#: Stands twice before each text in a row of symbols.
GAP = -1
RATE = 0.01
#: Pieces in which the tasks' parameters are averaged.
SLICES = 64
#: Score of a word or group that does not occur.
ABSENT = -1e4
END = b""


class Vocabulary(dict):
    """Places of the common words; -1 for any other word."""

    def __missing__(self, word: bytes) -> int:
        return -1


class Symbols(NamedTuple):
    """Numbers of the words with own vectors, and after them the numbers of endings that the others share."""

    own: dict[bytes, int]
    endings: dict[bytes, int]

    def of(self, word: bytes) -> int:
        found = self.own.get(word)
        return self.endings.get(word[-ENDING:], OWN_WORDS + ENDINGS - 1) if found is None else found


def group_of(symbols: np.ndarray) -> np.ndarray:
    return np.where(symbols < OWN_WORDS, symbols // GROUP_WORDS, symbols - OWN_WORDS + GROUPS)


def tokens(text: bytes) -> list[bytes]:
    return [*text.translate(LOWER_BYTES).split(), END]


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n`` for every distinct token of the documents, summed in each task before the shuffle."""

    def run(batches):
        found = Counter()
        for batch in batches:
            for t in batch[text]:
                found.update(tokens((t or "").encode()))
                if len(found) > COUNTING_WORDS:
                    yield pd.DataFrame({"word": list(found), "n": list(found.values())})
                    found.clear()
        yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    return docs.select(text).mapInPandas(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_words(counts: DataFrame, most: int = COMMON_WORDS) -> pd.DataFrame:
    """The words above the lowest count that at most ``most`` words exceed, commonest first."""
    step = F.floor(8 * F.log2("n"))
    sizes = counts.groupBy(step.alias("step")).count().orderBy(F.col("step").desc()).collect()
    total, lowest = 0, None
    for row in sizes:  # some hundred steps at most
        total += row["count"]
        if total > most:
            break
        lowest = row["step"]
    found = counts.where(F.lit(False) if lowest is None else step >= lowest).toArrow().to_pandas()
    return found.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)


def choose_symbols(common: pd.DataFrame) -> Symbols:
    own = {END: 0}
    for word in common["word"]:
        if len(own) == OWN_WORDS:
            break
        own.setdefault(word, len(own))
    endings = Counter()
    for word, n in zip(common["word"], common["n"]):
        if word not in own:
            endings[word[-ENDING:]] += n
    best = sorted(endings, key=lambda e: (-endings[e], e))[:ENDINGS - 1]
    return Symbols(own, {e: OWN_WORDS + i for i, e in enumerate(best)})


def symbol_sizes(counts: DataFrame, symbols: Symbols) -> np.ndarray:
    """Tokens and distinct words of each symbol in training, one row per symbol."""
    size = OWN_WORDS + ENDINGS

    def run(batches):
        total = np.zeros((size, 2), np.int64)
        for batch in batches:
            ids = np.array([symbols.of(w) for w in batch["word"]], np.int64)
            total += np.column_stack((np.bincount(ids, batch["n"], size), np.bincount(ids, minlength=size))).astype(np.int64)
        yield pd.DataFrame({"symbol": range(size), "n": total[:, 0], "words": total[:, 1]})[total[:, 1] > 0]

    out = np.zeros((size, 2))
    for row in counts.mapInPandas(run, "symbol int, n long, words long").groupBy("symbol").agg(F.sum("n"), F.sum("words")).collect():
        out[row[0]] = row[1:]
    return out


def noise_shares(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log shares of the groups among tokens, and of the words within each group; ``ABSENT`` where none occur."""
    n = sizes[:, 0].copy()
    n[0] += 0.5
    n[OWN_WORDS:] += 0.5 * (sizes[OWN_WORDS:, 1] + 1)
    words = n[:OWN_WORDS].reshape(GROUPS, GROUP_WORDS)
    groups = np.concatenate((words.sum(axis=1), n[OWN_WORDS:]))
    words[words.sum(axis=1) == 0] = 1  # an absent group's shares play no part, but must be finite
    with np.errstate(divide="ignore", invalid="ignore"):
        log_group, log_word = np.log(groups / groups.sum()), np.log(words / words.sum(axis=1, keepdims=True))
    return tuple(np.where(np.isfinite(x), x, ABSENT).astype(np.float32) for x in (log_group, log_word))


def number_tokens(texts: list[bytes], symbols: Symbols) -> np.ndarray:
    """All tokens of the texts as symbols, in one row, with two gaps before each text."""
    found = []
    for t in texts:
        found += [GAP, GAP, *map(symbols.of, tokens(t))]
    return np.array(found, np.int16)


def draws_of(row: np.ndarray, turn: int) -> np.ndarray:
    """The draws of a round: tokens with the two before them, as symbols, one line each; a gap counts as an end."""
    at = np.flatnonzero(row != GAP)
    if len(at) > LEAST_STEPS * BATCH:
        at = at[turn::ROUNDS]
    return np.maximum(np.column_stack((row[at - 2], row[at - 1], row[at])), 0).astype(np.int64)


class Model:
    """The parameters, all in one vector ``flat`` so that they can be averaged; ``parts`` are views of it."""

    shapes = {"in": (OWN_WORDS + ENDINGS, WIDTH), "far": (WIDTH, WIDTH), "near": (WIDTH, WIDTH),
              "group": (GROUPS + ENDINGS, WIDTH), "group_bias": (GROUPS + ENDINGS,),
              "word": (GROUPS, GROUP_WORDS, WIDTH), "word_bias": (GROUPS, GROUP_WORDS)}

    def __init__(self, flat: np.ndarray):
        self.flat = flat.astype(np.float32)
        self.parts = self.split(self.flat)

    @classmethod
    def split(cls, flat: np.ndarray) -> dict[str, np.ndarray]:
        cuts = np.cumsum([int(np.prod(s)) for s in cls.shapes.values()])
        return {k: x.reshape(s) for (k, s), x in zip(cls.shapes.items(), np.split(flat, cuts[:-1]))}

    @classmethod
    def start(cls, log_group: np.ndarray, log_word: np.ndarray, seed: int = 1) -> Model:
        model = cls(np.random.default_rng(seed).normal(0, 0.1, sum(int(np.prod(s)) for s in cls.shapes.values())))
        model.parts["far"][:] = model.parts["near"][:] = np.eye(WIDTH)
        model.parts["group_bias"][:], model.parts["word_bias"][:] = log_group, log_word
        return model

    def score(self, before: np.ndarray, last: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Normalised natural log-probability of each symbol after the two before it."""
        p, out = self.parts, np.empty(len(symbols), np.float32)
        # The last column is 1 and meets the bias, so one product gives whole scores.
        far = np.column_stack((p["in"] @ p["far"], np.ones(len(p["in"]), np.float32)))
        near = np.column_stack((p["in"] @ p["near"], np.zeros(len(p["in"]), np.float32)))
        groups = np.vstack((p["group"].T, p["group_bias"]))
        words = np.concatenate((p["word"].transpose(0, 2, 1), p["word_bias"][:, None]), axis=1)
        for at in range(0, len(symbols), 1 << 16):
            cut = slice(at, at + (1 << 16))
            context, group, place = far.take(before[cut], axis=0), group_of(symbols[cut]), symbols[cut] % GROUP_WORDS
            context += near.take(last[cut], axis=0)
            found = _log_share(context, groups, group)
            for k, rows in _by_group(group):
                found[rows] += _log_share(context.take(rows, axis=0), words[k], place[rows])
            out[cut] = found
        return out

    def gradient(self, draws: np.ndarray, log_group: np.ndarray, log_word: np.ndarray) -> np.ndarray:
        """Slope of the mean noise-contrastive loss, with the expected share of each noise word in place of drawn ones."""
        p, flat = self.parts, np.zeros_like(self.flat)
        g, group = self.split(flat), group_of(draws[:, 2])
        # Draws of a group stand together, so that its words take one cut of them.
        order = np.argsort(group.astype(np.int16), kind="stable")
        (a, b, c), group = draws.take(order, axis=0).T, group.take(order)
        first, second = p["in"].take(a, axis=0), p["in"].take(b, axis=0)
        # The last column is 1 and meets the bias, as in scoring.
        context = np.ones((len(draws), WIDTH + 1), np.float32)
        context[:, :WIDTH] = first @ p["far"] + second @ p["near"]
        back = np.zeros((len(draws), WIDTH), np.float32)
        g["group"][:], g["group_bias"][:] = _contrast(context, group, p["group"], p["group_bias"], log_group, back)
        edges = np.searchsorted(group, np.arange(GROUPS + 1))
        for k in np.flatnonzero(np.diff(edges)):
            cut = slice(edges[k], edges[k + 1])
            g["word"][k], g["word_bias"][k] = _contrast(context[cut], c[cut] % GROUP_WORDS, p["word"][k], p["word_bias"][k], log_word[k], back[cut])
        g["far"][:], g["near"][:] = first.T @ back, second.T @ back
        used, each = np.concatenate((a, b)), np.concatenate((p["far"] @ back.T, p["near"] @ back.T), axis=1)
        for i, slopes in enumerate(each):
            g["in"][:, i] = np.bincount(used, slopes, len(p["in"]))
        flat /= len(draws)
        return flat


def _by_group(group: np.ndarray):
    """The groups of words with own vectors that occur, each with its rows."""
    order = np.argsort(group, kind="stable")
    edges = np.searchsorted(group[order], np.arange(GROUPS + 1))
    return [(k, order[i:j]) for k, (i, j) in enumerate(zip(edges, edges[1:])) if j > i]


def _log_share(context: np.ndarray, columns: np.ndarray, chosen: np.ndarray, block: int = 1024) -> np.ndarray:
    """Logarithm of the chosen column's share of the exponentials; trained scores are far below the limit of ``exp``.

    Scores are kept for as many rows at a time as a processor's cache holds.
    """
    out, ones = np.empty(len(chosen), np.float32), np.ones(columns.shape[1], np.float32)
    scores, rows = np.empty((min(block, len(chosen)), columns.shape[1]), np.float32), np.arange(block)
    for at in range(0, len(chosen), block):
        now = scores[:len(chosen) - at]
        np.matmul(context[at:at + block], columns, out=now)
        picked = now[rows[:len(now)], chosen[at:at + block]]
        out[at:at + block] = picked - np.log(np.exp(now, out=now) @ ones)
    return out


def _contrast(context: np.ndarray, chosen: np.ndarray, vectors: np.ndarray, bias: np.ndarray, log_noise: np.ndarray, back: np.ndarray,
              block: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the summed loss of telling the chosen column from ``NOISE`` noise columns of known shares.

    Returns those of the columns' vectors and biases, and adds those of the contexts to ``back``. Scores are kept for as many
    rows at a time as a processor's cache holds.
    """
    noise = NOISE * np.exp(log_noise)
    least, square = np.maximum(noise, np.float32(1e-30)), noise * noise
    columns, total = np.vstack((vectors.T, bias)), np.zeros((len(vectors), WIDTH + 1), np.float32)
    for at in range(0, len(chosen), block):
        own, picked = context[at:at + block], chosen[at:at + block]
        rows, odds = np.arange(len(own)), own @ columns
        with np.errstate(over="ignore"):  # infinite odds give the slope's limit
            np.exp(odds, out=odds)
        odds += least
        missed = least[picked] / odds[rows, picked]
        # A noise column's slope is its share times odds / (odds + share), here without a second product.
        slope = np.subtract(noise, np.divide(square, odds, out=odds), out=odds)
        slope[rows, picked] -= missed
        total += slope.T @ own
        back[at:at + block] += slope @ vectors
    return total[:, :WIDTH], total[:, WIDTH]


def take_steps(model: Model, draws: np.ndarray, log_group: np.ndarray, log_word: np.ndarray, turn: int) -> Model:
    """Adam steps over all draws in seeded order, in as many passes as ``LEAST_STEPS`` needs."""
    rng, model = np.random.default_rng(turn), Model(model.flat)
    steps = max(LEAST_STEPS, -(-len(draws) // BATCH))
    order = np.concatenate([rng.permutation(len(draws)) for _ in range(-(-steps * BATCH // len(draws)))])
    m, v = np.zeros_like(model.flat), np.zeros_like(model.flat)
    for step in range(1, steps + 1):
        g = model.gradient(draws[order[(step - 1) * BATCH:step * BATCH]], log_group, log_word)
        rate = RATE * (1 - (turn + step / (steps + 1)) / ROUNDS) / (1 - 0.9**step)
        for at in range(0, len(g), 1 << 14):  # short enough for a processor's cache
            x, mean, square = g[at:at + (1 << 14)], m[at:at + (1 << 14)], v[at:at + (1 << 14)]
            mean += 0.1 * (x - mean)
            square += 0.001 * (x * x - square)
            model.flat[at:at + (1 << 14)] -= np.float32(rate) * mean / (np.sqrt(square / np.float32(1 - 0.999**step)) + np.float32(1e-8))
    return model


def train(docs: DataFrame, symbols: Symbols, sizes: np.ndarray, text: str = "text") -> Model:
    """The model learnt from draws of all the documents; the number of training tasks grows with the draws."""
    log_group, log_word = noise_shares(sizes)
    model = Model.start(log_group, log_word)

    def pick(batches):
        for batch in batches:
            for i in range(0, len(batch), PIECE_TEXTS):
                found = number_tokens([(t or "").encode() for t in batch[text].iloc[i:i + PIECE_TEXTS]], symbols)
                yield pd.DataFrame({"n": [np.count_nonzero(found != GAP)], "draws": [found.tobytes()]})

    draws = docs.select(text).mapInPandas(pick, "n long, draws binary").where("n > 0").checkpoint()
    total = draws.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    dealt = draws.repartition(-(-total // TASK_DRAWS) or 1)
    for turn in range(ROUNDS if total else 0):

        def learn(batches, model=model, turn=turn):
            own = b"".join(x for batch in batches for x in batch["draws"])
            if own:
                found = draws_of(np.frombuffer(own, np.int16), turn)
                parts = np.array_split(take_steps(model, found, log_group, log_word, turn).flat.astype(float), SLICES)
                yield pd.DataFrame({"slice": range(SLICES), "n": len(found), "part": parts})

        means = dealt.mapInPandas(learn, "slice int, n long, part array<double>").groupBy("slice").agg(
            Summarizer.mean(array_to_vector("part"), F.col("n").cast("double")).alias("mean")).orderBy("slice").collect()
        model = Model(np.concatenate([row["mean"].toArray() for row in means]))
    return model


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text, learnt from the documents in ``training``.

    Returns ``key``, ``n_tokens``, ``n_known`` (met in training), ``train_tokens``, ``base_score`` (by smoothed
    word counts alone) and ``score`` (by the model).
    """
    learnt = docs.where(training)
    counts = count_words(learnt, text).checkpoint()
    all_tokens, all_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = common_words(counts)
    symbols = choose_symbols(common)
    sizes = symbol_sizes(counts, symbols)
    # What a word's count is divided by for its share of its group; a word with own vectors has no such factor.
    divisor = np.log10(sizes[:, 0] + 0.5 * (sizes[:, 1] + 1))
    divisor[:OWN_WORDS] = np.log10(0.5)
    held = docs.sparkSession.sparkContext.broadcast((
        Vocabulary(zip(common["word"], range(len(common)))), np.append(np.log10(common["n"].to_numpy() + 0.5), 0.0),
        np.array([*map(symbols.of, common["word"]), -1]), divisor, symbols, train(learnt, symbols, sizes, text).flat))

    def run(texts):
        places, share, symbol_of, divisor, symbols, flat = held.value
        out, found = [], []
        for t in texts:
            words = tokens(t)
            at = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
            rare = np.flatnonzero(at < 0)
            others = [words[i] for i in rare.tolist()]
            s = symbol_of[at]
            s[rare] = [symbols.of(w) for w in others]
            shared = (s >= OWN_WORDS) | (at < 0)
            by_count = share[at]
            out.append([len(words), len(words) - len(rare), by_count.sum(), (by_count - divisor[s])[shared].sum(), list(Counter(others).items())])
            found += [np.zeros(2, np.int64), s]
        if found:
            s = np.concatenate(found)
            follows, at = Model(flat).score(s[:-2], s[1:-1], s[2:]), 0
            for row in out:
                row[3] += follows[at:at + row[0]].sum(dtype=np.float64) / np.log(10)
                at += row[0] + 2
        return [list(column) for column in zip(*out)]

    scored = map_texts(docs.withColumn("_row", F.monotonically_increasing_id()), ["_row", key],
                       "n_tokens long, common long, base double, model double, rare array<struct<word: binary, times: int>>",
                       run, text).checkpoint()
    rare = scored.select("_row", F.explode("rare").alias("r")).select("_row", "r.word", "r.times")
    known = F.col("n").isNotNull()
    per_text = rare.join(counts, "word", "left").groupBy("_row").agg(
        F.sum(F.when(known, F.col("times")).otherwise(0)).alias("met"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("part"))
    part = F.coalesce("part", F.lit(0.0))
    return scored.drop("rare").join(per_text, "_row", "left").select(
        key, "n_tokens", (F.col("common") + F.coalesce("met", F.lit(0))).alias("n_known"), F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + part - F.col("n_tokens") * float(np.log10(all_tokens + 0.5 * (all_words + 1)))).alias("base_score"),
        (F.col("model") + part).alias("score"))
