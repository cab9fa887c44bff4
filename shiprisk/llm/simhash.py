"""Near-duplicates by SimHash: 64-bit fingerprints of word shingles, linked at a few differing bits.

Equal fingerprints are one entry. Entries are laid out in tiles by the number of set bits in each third of
the fingerprint; two fingerprints differ in at least as many bits as these counts do, so only tile pairs
whose counts are within the radius are compared, in full, with exclusive-or and bit counts in numpy. A tile
holds a bounded number of entries; counts shared by more entries have several tiles, each compared with each.
A pair of tiles reports no more links than it has entries: one to the first entry of each linked group.

Defined cases: a null or empty text has no words and fingerprint zero, which is linked like any other;
a text with fewer words than a shingle has one shingle, the whole text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shiprisk.llm.components import connected_components
from shiprisk.llm.texts import LOWER_BYTES, map_texts

SEED = 42
#: Most fingerprints in a tile.
TILE = 2048
#: Parts of a fingerprint whose set bits are counted; more parts skip more tile pairs, but copy tiles more often.
PARTS = 3


def fingerprint(text: bytes, shingle: int) -> int:
    """Bit i is 1 if it is set in more than half of the hashes of the text's shingles, repeats included."""
    words = text.translate(LOWER_BYTES).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    begins = np.concatenate(([0], ends[:-shingle])).tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(begins, (ends[shingle - 1:] - 1).tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``print``, the fingerprint as a signed 64-bit integer, for every document."""
    return map_texts(docs, [key], "print long", lambda texts: [
        np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)], text)


def linked_within(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints (column ``print``, distinct) with at most ``radius`` differing bits.

    Every group that the full set of such pairs connects is connected by the links returned.
    """
    edges = [64 * i // PARTS for i in range(PARTS + 1)]
    counts = [F.bit_count(F.shiftrightunsigned("print", a).bitwiseAND((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    cells = prints.withColumn("cell", sum((c * 64**i for i, c in enumerate(counts)), F.lit(0)))
    # Some ten thousand cells at most, whatever the input.
    tiles = cells.groupBy("cell").agg(F.ceil(F.count("*") / (TILE * 0.8)).cast("int").alias("tiles"))
    placed = cells.join(F.broadcast(tiles), "cell").withColumn("tile", F.pmod(F.xxhash64("print"), "tiles").cast("int"))

    packed = placed.groupBy("cell", "tile").agg(F.collect_list("print").alias("own")).checkpoint()
    # A tile meets the tiles of its own and of later cells within the radius.
    steps = [s for s in np.ndindex(*[2 * radius + 1] * PARTS) if sum(abs(x - radius) for x in s) <= radius]
    steps = sorted({sum((x - radius) * 64**i for i, x in enumerate(s)) for s in steps})
    asked = packed.select("cell", "tile", "own", F.explode(F.array(*[F.lit(s) for s in steps if s >= 0])).alias("step")).select(
        (F.col("cell") + F.col("step")).alias("cell"), F.col("tile").alias("from_tile"), F.col("own").alias("other"), "step")
    pairs = asked.join(packed, "cell").where("step > 0 or from_tile <= tile").select("other", "own")

    def compare(batches):
        for batch in batches:
            found = [link_pair(a, b, radius)
                     for a, b in zip(batch["other"], batch["own"])]
            both = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
            yield pd.DataFrame({"a": both[:, 0], "b": both[:, 1]})

    return pairs.repartition(F.xxhash64("other", "own")).mapInPandas(compare, "a long, b long")


def link_pair(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Links within the radius between two tiles, thinned to one fewer than the entries of each linked group."""
    a, b = [], []
    for at in range(0, len(left), 256):
        near = np.bitwise_count((left[at:at + 256, None] ^ right[None, :]).view(np.uint64)) <= radius
        i, j = np.nonzero(near)
        a.append(i + at)
        b.append(j)
    i, j = np.concatenate(a), np.concatenate(b)
    differ = left[i] != right[j]
    i, j = i[differ], j[differ]
    if not len(i):
        return np.zeros((0, 2), np.int64)
    nodes, ends = np.unique(np.concatenate((left[i], right[j])), return_inverse=True)
    x, y = ends[:len(i)], ends[len(i):]
    root, before = np.arange(len(nodes)), None
    while before is None or (root != before).any():
        before = root.copy()
        low = np.minimum(root[x], root[y])
        np.minimum.at(root, root[x], low)
        np.minimum.at(root, root[y], low)
        root = root[root]
    moved = root != np.arange(len(nodes))
    return np.column_stack((nodes[moved], nodes[root[moved]]))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document its ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    ``component_id`` is the smallest key that the document reaches over links, its own included.
    """
    found = fingerprints(docs, shingle, key, text).checkpoint()
    entries = found.groupBy("print").agg(F.min(key).alias("first_key")).checkpoint()
    groups = connected_components(linked_within(entries.select("print"), radius))
    # Fingerprints in no link are groups of their own; only the others pass through the joins with groups.
    linked = groups.join(entries, groups["node"] == entries["print"]).select("node", "root", "first_key")
    lowest = linked.groupBy("root").agg(F.min("first_key").alias("lowest"))
    names = linked.join(lowest, "root").select(F.col("node").alias("print"), "lowest")
    named = entries.join(names, "print", "left").select("print", F.coalesce("lowest", "first_key").alias("component_id"))
    # Written, so that Spark can split the join where very many documents share a fingerprint.
    named = named.checkpoint()
    return found.join(named, "print").select(
        key, F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
