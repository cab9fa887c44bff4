"""Encoding and decoding with a merge-type SentencePiece vocabulary.

A text is cut where no piece of the vocabulary crosses: before a run of spaces, around line breaks and, if
the vocabulary allows, between letters and signs. Each distinct segment is merged once per worker, from an agenda of adjacent symbol pairs ordered by score,
and remembered. All segments new to an Arrow batch are also encoded by the sentencepiece library, and the
ids must agree.

Defined cases: a null or empty text has only the begin and end ids; characters outside the vocabulary
become their UTF-8 bytes' pieces.
"""

from __future__ import annotations

import hashlib
import heapq
import re

import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from shiprisk.llm.texts import map_texts

SPACE = "▁"  # the sign that stands for a space in pieces
#: Ways to cut a text into segments, the finest first; a cut depends on the two characters beside it only.
LETTERS = "0-9A-Za-z\u00c0-\u024f"
CUTS = (rf"{SPACE}+(?:[{LETTERS}]+|[^{LETTERS}{SPACE}\n]+)?|[{LETTERS}]+|[^{LETTERS}{SPACE}\n]+|\n",
        rf"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
#: Segments that a worker remembers before it starts afresh.
MEMORY = 1_500_000


class PieceCodec:
    """Encodes and decodes with the vocabulary in ``model``, the bytes of a SentencePiece model file."""

    def __init__(self, model: bytes):
        self.library = sp = SentencePieceProcessor(model_proto=model)
        usual = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_byte(i) or sp.is_unknown(i))]
        pieces = {sp.id_to_piece(i): i for i in usual}
        whole = (find for find in (re.compile(c).findall for c in CUTS) if all(len(find(p)) == 1 for p in pieces))
        self.segments = next(whole, None)
        if not self.segments:
            raise ValueError("the vocabulary has pieces that cross a space or a line break")
        self.order = {p: -sp.get_score(i) for p, i in pieces.items()}
        self.packed = {p: _pack([i]) for p, i in pieces.items()}
        self.bytes = [_pack([sp.piece_to_id(f"<0x{b:02X}>")]) for b in range(256)]
        self.begin, self.end = _pack([sp.bos_id()]), _pack([sp.eos_id()])
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text with begin and end, as little-endian unsigned 32-bit integers."""
        cut = [self.segments(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > MEMORY:
            self.known.clear()
        ids = [list(map(self.known.get, s)) for s in cut]
        late = [k for k, x in enumerate(ids) if None in x]
        if late:
            new = {s for k in late for s, x in zip(cut[k], ids[k]) if x is None}
            found = {s: self._merge(s) for s in new}
            self._compare(found)
            self.known.update(found)
            for k in late:
                ids[k] = map(self.known.__getitem__, cut[k])
        return [self.begin + b"".join(x) + self.end for x in ids]

    def decode(self, ids: list[bytes]) -> list[str]:
        return self.library.decode([np.frombuffer(x, "<u4").tolist() for x in ids], num_threads=1)

    def _merge(self, segment: str) -> bytes:
        """Merge the best-scored adjacent pair, the leftmost of equals, until no pair is a piece."""
        symbols = list(segment)
        n, order = len(symbols), self.order
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(order[p], i, p) for i, p in enumerate(map(str.__add__, symbols, symbols[1:])) if p in order]
        heapq.heapify(agenda)
        while agenda:
            _, i, piece = heapq.heappop(agenda)
            j = after[i]
            if j >= n or not symbols[i] or symbols[i] + symbols[j] != piece:
                continue  # one of the two has been merged with another symbol
            symbols[i], symbols[j] = piece, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (p := piece + symbols[k]) in order:
                    heapq.heappush(agenda, (order[p], i, p))
            if (h := before[i]) >= 0 and (p := symbols[h] + piece) in order:
                heapq.heappush(agenda, (order[p], h, p))
        packed = self.packed
        return b"".join([packed.get(s) or b"".join([self.bytes[b] for b in s.encode()]) for s in symbols if s])

    def _compare(self, found: dict[str, bytes]) -> None:
        """Encode all new segments, one a line, in one call of the library."""
        line = self.bytes[10]
        if _pack(self.library.encode("\n" + "\n".join(found))) != self._merge(SPACE) + line + line.join(found.values()):
            raise ValueError("merged ids differ from the sentencepiece library's")


def _pack(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


_codecs: dict[str, PieceCodec] = {}


def codec(model: bytes) -> PieceCodec:
    """The worker's codec for a model; it keeps the segments it has met between tasks."""
    name = hashlib.sha256(model).hexdigest()
    if name not in _codecs:
        _codecs[name] = PieceCodec(model)
    return _codecs[name]


def encode_texts(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids``, the token ids of the whole text with begin and end, for every document."""

    def run(texts):
        return [[np.frombuffer(x, "<u4").astype(np.int32) for x in codec(model).encode([t.decode() for t in texts])]]

    return map_texts(docs, [key], "ids array<int>", run, text)


def digest_round_trip(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document, the number of its ids and the SHA-256 of the ids and of the text decoded from them."""

    def run(texts):
        ids = codec(model).encode([t.decode() for t in texts])
        back = codec(model).decode(ids)
        return [[len(x) // 4 for x in ids], [hashlib.sha256(x).hexdigest() for x in ids],
                [hashlib.sha256(t.encode()).hexdigest() for t in back]]

    return map_texts(docs, [key], "n_tokens long, ids_sha256 string, decoded_sha256 string", run, text)
