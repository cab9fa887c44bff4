"""Whole texts in Arrow batches: words split at ASCII white space, their hashes, and passes over a text column.

A null text counts as empty. Texts are taken in chunks of a few MB, so a task's memory does not depend
on how many rows an Arrow batch holds; one text longer than a chunk is a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2_000_000
#: The same words as a Java regular expression, for DataFrame expressions.
WORD = r"[^\x20\x09-\x0D]+"

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LOWER_BYTES = LOWER.tobytes()

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """The words of several texts. ``data`` holds the texts' bytes, each text followed by a space.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``k`` has the words ``first[k]:first[k + 1]`` and
    begins at byte ``begins[k]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    begins: np.ndarray


def split_words(texts: list[bytes], lower: bool = False) -> Words:
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    if lower:
        data = LOWER[data]
    space = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate(([0], edges))
    begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
    starts, ends = edges[0::2], edges[1::2]
    return Words(data, starts, ends, np.searchsorted(starts, begins), begins)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each byte span; spans are in order of their starts.

    Prefix sums give every span's hash at the cost of one pass over the bytes.
    """
    out = np.empty(len(starts), np.uint64)
    for at in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(starts // CHUNK_BYTES)) + 1):
        if not len(at):
            continue
        low, high = int(starts[at[0]]), int(ends[at].max())
        while len(_powers[0]) <= high - low:
            for i, base in enumerate((_BASE, _INVERSE)):
                _powers[i] = np.cumprod(np.concatenate(([np.uint64(1)], np.full(max(high - low, 1 << 16), base))))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * _powers[0][:high - low], out=sums[1:])
        out[at] = (sums[ends[at] - low] - sums[starts[at] - low]) * _powers[1][starts[at] - low]
    return mix(out)


def hash_ngrams(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``n`` words, and the offsets of each text's runs."""
    h = words[:max(len(words) - n + 1, 0)].copy()
    for i in range(1, n):
        h = mix(h * np.uint64(3) + words[i:len(h) + i])
    whole = np.zeros(len(words) + 1, np.int64)
    for a, b in zip(first[:-1], first[1:]):
        whole[a:max(b - n + 1, a)] = 1
    keep = whole[:len(h)].astype(bool)
    return h[keep], np.concatenate(([0], np.cumsum(whole)))[first]


def sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each text's span ``first[k]:first[k + 1]``; 0 for an empty span.

    Each span is summed by itself, so a text's sum does not depend on the texts beside it.
    """
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    out, some = np.zeros((len(first) - 1, *values.shape[1:]), kind), first[1:] > first[:-1]
    if some.any():
        out[some] = np.add.reduceat(values[:first[-1]], first[:-1][some], axis=0, dtype=kind)
    return out


def chunks(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of a batch with at most ``CHUNK_BYTES`` of text, or a single row, and their texts in UTF-8."""
    column = batch.column(text)
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes) // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(sizes)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            part = batch.slice(a, b - a)
            yield part, [t or b"" for t in part.column(text).cast(pa.large_binary()).to_pylist()]


def map_texts(docs: DataFrame, keys: list[str], fields: str, compute: Callable[[list[bytes]], list],
              text: str = "text") -> DataFrame:
    """One row per document: ``keys`` and the columns ``fields`` (DDL) that ``compute`` gives for its texts.

    Only ``keys`` and the text are read; other columns, whatever their names, play no part.
    """
    rows = docs.select(*keys, text)
    schema = StructType([docs.schema[k] for k in keys] + StructType.fromDDL(fields).fields)
    arrow = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            for part, texts in chunks(batch, text):
                columns = [part.column(k) for k in keys] + list(compute(texts))
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
                     for c, f in zip(columns, arrow)], schema=arrow)

    return rows.mapInArrow(run, schema)


def keep_texts(docs: DataFrame, decide: Callable[[list[bytes]], np.ndarray], text: str = "text") -> DataFrame:
    """The documents, with all their columns, for whose text ``decide`` is true."""

    def run(batches):
        for batch in batches:
            for part, texts in chunks(batch, text):
                yield part.filter(pa.array(np.asarray(decide(texts), bool)))

    return docs.mapInArrow(run, docs.schema)
