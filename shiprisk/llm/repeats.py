"""Substring deduplication: suffix automata find word sequences that an earlier text already has.

Every run of ``window`` words is a window. A window's anchor is its run of ``ANCHOR`` words with the lowest hash, so
equal windows have equal anchors wherever they stand. Neighbouring windows with one anchor form a passage. Only
passages with an anchor that occurs twice can repeat anything; equal ones are one from there on, known by its first
place. The remaining passages that share an anchor go to a shard by that anchor. For each shard a suffix automaton
takes up its passages in the order of the texts, and each passage is first streamed through it: where the longest match
reaches the length of a window, that window stands in an earlier text.

So an automaton meets only the passages that can match it, its size is bounded, and the work grows with the texts.
An anchor shared by very many different passages would outgrow a shard: each of their windows is dealt by its own words.

Defined cases: a null or empty text has no words; texts come in the order of their keys, null first, and those that share a
key in the order of a hash; a repeated row counts as one text and is not removed for its copy. Only key and text are read.
"""

from __future__ import annotations

from itertools import compress
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.texts import chunks, hash_spans, map_texts, mix, split_words

ANCHOR = 8
#: Words of the passages in a shard, and different passages that may share an anchor there.
SHARD_WORDS = 100_000
SHARED_BY = 2000

_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class SuffixAutomaton:
    """All word sequences of the passages added so far."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, follows: dict, link: int) -> int:
        self.next.append(follows)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _exactly(self, state: int, word: str) -> int:
        """The state after ``word`` whose longest sequence is one word longer than that of ``state``, split off if need be."""
        found, length = self.next[state][word], self.length[state] + 1
        if self.length[found] == length:
            return found
        copy = self._state(length, self.next[found].copy(), self.link[found])
        self.link[found] = copy
        while state >= 0 and self.next[state].get(word) == found:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[str]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._exactly(last, word)
                continue
            new, state = self._state(self.length[last] + 1, {}, 0), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._exactly(state, word)
            last = new

    def match(self, words: list[str]) -> list[int]:
        """For each word, the length of the longest sequence ending there that the automaton has."""
        out, state, length = [], 0, 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            out.append(length)
        return out


class RunHashes:
    """Hashes of any runs of words, from one pass over the words' hashes."""

    def __init__(self, words: np.ndarray):
        powers, self.back = (np.cumprod(np.append(np.uint64(1), np.full(len(words), base))) for base in (_BASE, _INVERSE))
        self.sums = np.append(np.uint64(0), np.cumsum(words * powers[:-1]))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


def lowest_of_each(values: np.ndarray, n: int) -> np.ndarray:
    """Place of the first lowest value among every ``n`` neighbours."""
    place, have = np.arange(len(values)), 1
    while have < n:
        step = min(have, n - have)
        left, right = place[:-step], place[step:]
        place = np.where(values[right] < values[left], right, left)
        have += step
    return place


def cut_passages(texts: list[bytes], window: int) -> pa.ListArray:
    """The passages of each text: anchor, hash of the content, first word and number of windows."""
    w = split_words(texts)
    runs = RunHashes(hash_spans(w.data, w.starts, w.ends))
    n = max(len(w.starts) - window + 1, 0)
    text_of = np.repeat(np.arange(len(texts)), np.diff(w.first))
    inside = text_of[:n] == text_of[window - 1:] if n else np.zeros(0, bool)
    grams = np.arange(len(w.starts) - ANCHOR + 1) if n else np.zeros(0, np.int64)
    anchors = runs.of(grams, grams + ANCHOR)
    place = lowest_of_each(anchors, window - ANCHOR + 1) if n else grams
    breaks = np.ones(n + 1, bool)
    breaks[1:n] = (place[1:] != place[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(breaks)
    starts, ends = edges[:-1], edges[1:]
    starts, ends = starts[inside[starts]], ends[inside[starts]]
    owner = text_of[starts]
    passages = pa.StructArray.from_arrays([
        pa.array(anchors[place[starts]].view(np.int64)), pa.array(runs.of(starts, ends + window - 1).view(np.int64)),
        pa.array((starts - w.first[owner]).astype(np.int32)), pa.array((ends - starts).astype(np.int32))],
        ["anchor", "content", "start", "size"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)), passages)


def written(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder as Parquet and read again: smaller than a checkpoint of many short rows."""
    spark = rows.sparkSession
    path = f"{spark.sparkContext.getCheckpointDir()}/passages-{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def kept_windows(texts: DataFrame, firsts: DataFrame, window: int) -> DataFrame:
    """The windows of ``firsts``, passages that share their anchors, that no earlier text has: ``name``, ``start`` and ``size``."""
    single = F.col("contents") > SHARED_BY
    words = firsts.agg(F.sum(F.when(single, F.col("size") * window).otherwise(F.col("size") + window - 1))).first()[0]
    shards = 1 + (words or 0) // SHARD_WORDS
    shard = F.when(~single, F.pmod(F.xxhash64("anchor"), F.lit(shards)).cast("int"))
    wanted = firsts.groupBy("name").agg(F.collect_list(F.struct(shard.alias("shard"), "start", "size")).alias("wanted"))

    def read(batches):
        for batch in batches:
            for part, found in chunks(batch, "text"):
                rows = []
                for i, (text, asked) in enumerate(zip(found, part.column("wanted").to_pylist())):
                    own = text.split()
                    for p in asked:
                        if p["shard"] is not None:
                            rows.append((i, p["shard"], p["start"], b" ".join(own[p["start"]:p["start"] + p["size"] + window - 1])))
                            continue
                        for start in range(p["start"], p["start"] + p["size"]):
                            words = b" ".join(own[start:start + window])
                            rows.append((i, crc32(words) % shards, start, words))
                at, to, starts, passages = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays([
                    part.column("name").take(pa.array(at, pa.int32())), pa.array(to, pa.int32()), pa.array(starts, pa.int32()),
                    pa.array(passages, pa.binary()).cast(pa.string())], ["name", "shard", "start", "words"])

    name = f"name {texts.schema['name'].dataType.simpleString()}"
    passages = texts.join(wanted, "name").select("name", "text", "wanted").mapInArrow(read, f"{name}, shard int, start int, words string")
    # Windows that are rows of their own may be equal.
    passages = passages.groupBy("shard", "words").agg(F.min(F.struct("name", "start")).alias("at")).select("shard", "words", "at.*")

    def stream(batches):
        shard, automaton = None, SuffixAutomaton()
        for batch in batches:
            at, starts, sizes = [], [], []
            for i, (own, start, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("shard", "start", "words")))):
                if own != shard:
                    shard, automaton = own, SuffixAutomaton()
                words = text.split(" ")
                new = np.array(automaton.match(words)[window - 1:]) < window
                automaton.add(words)
                edges = np.flatnonzero(np.diff(np.concatenate(([False], new, [False]))))
                at += [i] * (len(edges) // 2)
                starts += (edges[0::2] + start).tolist()
                sizes += (edges[1::2] - edges[0::2]).tolist()
            yield pa.RecordBatch.from_arrays([batch.column("name").take(pa.array(at, pa.int32())), pa.array(starts, pa.int32()),
                                              pa.array(sizes, pa.int32())], ["name", "start", "size"])

    # Spark sorts each shard's passages, so they are streamed and never held as a whole.
    return passages.repartition("shard").sortWithinPartitions("shard", "name", "start").mapInArrow(stream, f"{name}, start int, size int")


def remove_repeats(docs: DataFrame, window: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text without the words of windows that an earlier text, or an earlier place of the same text, has.

    Returns ``key``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by single spaces. What counts as earlier is judged on
    the texts as given, not on what is left of them.
    """
    texts = docs.select(F.struct(F.col(key).alias("id"), F.hash(text).alias("text_hash")).alias("name"), F.col(text).alias("text"))
    passages = map_texts(texts, ["name"], "passages array<struct<anchor: long, content: long, start: int, size: int>>",
                         lambda found: [cut_passages(found, window)]).select("name", F.inline("passages"))
    # Written first, so that Spark can split the join where very many passages share an anchor.
    often = written(passages.groupBy("anchor").count().where("count > 1").select("anchor"))
    shared = written(passages.join(often, "anchor", "left_semi"))
    firsts = written(shared.groupBy("anchor", "content").agg(F.min(F.struct("name", "start", "size")).alias("at")).select("anchor", "at.*"))
    firsts = written(firsts.join(firsts.groupBy("anchor").agg(F.count("*").alias("contents")), "anchor"))
    kept = firsts.where("contents = 1").select("name", "start", "size").unionByName(kept_windows(texts, firsts.where("contents > 1"), window))
    marks = shared.select("name", "start", "size", F.lit(False).alias("stays")).unionByName(kept.withColumn("stays", F.lit(True))).groupBy(
        "name").agg(F.collect_list(F.struct("start", "size", "stays")).alias("marks"))

    def cut(batches):
        for batch in batches:
            for part, found in chunks(batch, "text"):
                sizes, removed, left = [], [], []
                marked = part.column("marks")
                for i, t in enumerate(found):
                    words = t.split()
                    gone = np.zeros(len(words), bool)
                    if marked[i].is_valid:
                        start, size, stays = (marked[i].values.field(f).to_numpy(zero_copy_only=False) for f in ("start", "size", "stays"))
                        windows = spans(start[~stays], start[~stays] + size[~stays], len(words)) & ~spans(start[stays], start[stays] + size[stays], len(words))
                        at = np.flatnonzero(windows)
                        gone = spans(at, at + window, len(words))
                    sizes.append(len(words))
                    removed.append(int(gone.sum()))
                    left.append(b" ".join(compress(words, ~gone)).decode())
                yield pa.RecordBatch.from_arrays([part.column("name"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                                  pa.array(left, pa.string())], ["name", "n_words", "n_removed", "kept"])

    out = texts.join(marks, "name", "left").select("name", "text", "marks").mapInArrow(
        cut, f"name {texts.schema['name'].dataType.simpleString()}, n_words long, n_removed long, kept string")
    return out.select(F.col("name.id").alias(key), "n_words", "n_removed", "kept")


def spans(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Whether each of ``n`` places lies in one of the spans."""
    return np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1))[:n] > 0
