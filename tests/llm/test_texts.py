"""The word splitter and span hashes against plain Python, on made-up odd texts."""

import re

import numpy as np

from shiprisk.llm import texts as tx

#: Made-up texts with every white space sign, repeated words, long words and none.
ODD = ["", " ", "a", " a  b\tc\x0bd\r\ne ", "x" * 5000, "é ü   z", "a b a b a b a b", "\x1c a\x85b"]


def test_words_are_those_of_the_pattern():
    w = tx.split_words([t.encode() for t in ODD])
    for k, t in enumerate(ODD):
        own = [w.data[a:b].tobytes().decode() for a, b in zip(w.starts[w.first[k]:w.first[k + 1]], w.ends[w.first[k]:w.first[k + 1]])]
        assert own == re.findall(r"[^\x20\x09-\x0D]+", t)


def test_hashes_follow_the_bytes_alone():
    w = tx.split_words([b"one two three", b"two " * 400_000 + b"one", b"three"])
    h = tx.hash_spans(w.data, w.starts, w.ends)
    words = [w.data[a:b].tobytes() for a, b in zip(w.starts, w.ends)]
    assert len(set(h.tolist())) == len({*zip(words, h.tolist())}) == 3


def test_ngrams_stay_inside_their_text():
    w = tx.split_words([b"a b c d", b"", b"a b", b"b c d"])
    grams, first = tx.hash_ngrams(tx.hash_spans(w.data, w.starts, w.ends), w.first, 3)
    assert np.diff(first).tolist() == [2, 0, 0, 1] and grams[1] == grams[2] != grams[0]
