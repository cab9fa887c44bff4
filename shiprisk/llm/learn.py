"""Small numpy classifiers, their calibration, and the bounded labelled sample they learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.texts import map_texts


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -40, 40)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, key: str, rows: int,
                    usable: Column | None = None, text: str = "text") -> DataFrame:
    """At most ``rows`` labelled documents of each class (0 and 1), as ``_key``, ``y`` and ``text``, written once.

    Labels of other documents play no part. Rows are picked in the order of a hash of their key, so that
    runs agree. The picked keys are the only rows sent to every executor; their number is bounded by
    ``rows``. Repeated labels count once, and of documents that share a key only the first text by order
    is taken, so the bound holds for any input.
    """
    marked = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    if usable is not None:
        marked = marked.where(usable)
    marked = marked.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("y")).distinct()
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("text"))
    marked = marked.join(texts.select("_key"), "_key", "left_semi")
    order = [F.xxhash64("_key"), F.col("_key")]
    picked = marked.where("y = 0").orderBy(*order).limit(rows).unionByName(
        marked.where("y = 1").orderBy(*order).limit(rows))
    found = texts.join(F.broadcast(picked), "_key").groupBy("_key", "y").agg(F.min("text").alias("text"))
    return found.repartition(8).checkpoint()


def collect_features(sample: DataFrame, features, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature rows (float32), labels and a fixed fifth of the rows to hold back for calibration.

    ``features`` turns a list of texts into a matrix of ``width`` columns. The sample is bounded, so
    its features are too; they are sent as 16-bit floats.
    """
    rows = map_texts(sample, ["_key", "y"], "x binary", lambda texts: [
        [row.tobytes() for row in features(texts).astype(np.float16)]]).orderBy("_key").toArrow().to_pandas()
    x = np.frombuffer(b"".join(rows["x"]), np.float16).reshape(len(rows), width).astype(np.float32)
    return x, rows["y"].to_numpy(np.float32), np.arange(len(rows)) % 5 == 4


def fit_logistic(x: np.ndarray, y: np.ndarray, l2: float = 1e-3, steps: int = 200, rate: float = 0.05,
                 weight: np.ndarray | None = None) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression, by full-batch Adam steps."""
    w, b = np.zeros(x.shape[1], np.float32), np.float32(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    weight = np.ones(len(y), np.float32) if weight is None else weight.astype(np.float32)
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        slope = weight * (sigmoid(x @ w + b) - y).astype(np.float32) / weight.sum()
        g = np.append(slope @ x + l2 * w, slope.sum())
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        move = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-9)
        w, b = (w - move[:-1]).astype(np.float32), np.float32(b - move[-1])
    return w, float(b)


def fit_scale(z: np.ndarray, y: np.ndarray, shift: bool = True) -> tuple[float, float]:
    """Slope and shift that turn raw scores into calibrated log-odds; a slope alone is an inverse temperature.

    Newton steps on held-back rows, with a weak pull towards slope 1. Without both classes: 1 and 0.
    """
    a, b = 1.0, 0.0
    if len(set(y.tolist())) < 2:
        return a, b
    for _ in range(30):
        p = sigmoid(a * z + b)
        r, s = p - y, np.maximum(p * (1 - p), 1e-6)
        g = np.array([r @ z + 0.1 * (a - 1), r.sum() + 0.1 * b])
        h = np.array([[s @ (z * z) + 0.1, s @ z], [s @ z, s.sum() + 0.1]])
        move = np.linalg.solve(h, g) if shift else np.array([g[0] / h[0, 0], 0.0])
        a, b = max(a - np.clip(move[0], -0.5, 0.5), 0.05), b - np.clip(move[1], -2, 2)
    return float(a), float(b)
