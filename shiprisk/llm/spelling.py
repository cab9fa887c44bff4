"""Spelling variants: words that differ by one letter, found by PartEnum signatures, and the common form they lead to.

A word's letters are a multiset, that is a binary vector with one place for each occurrence of a letter. One letter
more, less or other changes at most two places. The alphabet is cut into parts, so both places lie in at most two of
them, and the letters of all other parts agree: every set of two parts gives a word one signature, its letters
outside the set. They stay in their order, with marks for the hidden ones, which keeps most anagrams apart. A
letter more or less changes one part only, so a signature for each single part finds those pairs. Words that share a
signature are joined and kept if their edit distance is one.

Defined cases: a null or empty text has no words; repeated rows count as often as they occur. Only the text is read.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.texts import LOWER_BYTES, chunks

#: Parts of the alphabet. More parts give smaller groups to compare, but more signatures.
PARTS = 5
#: Distinct words that a counting task holds before it passes them on.
COUNTING_WORDS = 400_000
LETTERS = [chr(c) for c in (*range(0x61, 0x7B), *range(0xC0, 0x100))]


def count_words(docs: DataFrame, shortest: int = 7, text: str = "text") -> DataFrame:
    """``word`` and ``n`` for every run of letters of the texts with at least ``shortest`` code points, A-Z lower-cased."""
    letters = re.compile(f"[a-zÀ-ÿ]{{{shortest},}}")

    def run(batches):
        found = Counter()

        def rows():
            out = pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})
            found.clear()
            return out

        for batch in batches:
            for _, texts in chunks(batch, text):
                for t in texts:
                    found.update(letters.findall(t.translate(LOWER_BYTES).decode()))
                if len(found) > COUNTING_WORDS:
                    yield rows()
        yield rows()

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words of ``LETTERS`` (``word``, distinct, and ``n``) one edit apart, both ways round."""
    parts = [[c for c in LETTERS if ord(c) % PARTS == p] for p in range(PARTS)]
    signatures = [F.xxhash64(F.lit(p), F.translate("word", "".join(hidden), "")) for p, hidden in enumerate(parts)]
    for pair in combinations(range(PARTS), 2):
        hidden = "".join(parts[pair[0]] + parts[pair[1]])
        signatures.append(F.xxhash64(F.lit(str(pair)), F.translate("word", hidden, "_" * len(hidden))))
    signed = words.select("word", "n", F.explode(F.array(*signatures)).alias("signature"))
    pairs = signed.alias("a").join(signed.alias("b"), "signature").where(
        "a.word < b.word AND abs(length(a.word) - length(b.word)) <= 1 AND levenshtein(a.word, b.word, 1) = 1").select(
        F.col("a.word").alias("a"), F.col("a.n").alias("a_n"), F.col("b.word").alias("b"), F.col("b.n").alias("b_n")).distinct()
    return pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain that starts with the word, for the links ``word`` to ``form``.

    Each round doubles the length of the chains that are followed.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return roots


def group_variants(docs: DataFrame, shortest: int = 7, least: int = 2, times: int = 10, text: str = "text") -> DataFrame:
    """Every word of the texts that occurs ``least`` times or more, with its common form, if any.

    A word's ``form`` is its commonest near word (ties: the first in code-point order) if that occurs at least
    ``times`` as often. ``root`` is where the forms of forms end, or the word itself. ``n`` and ``form_n`` are counts, ``n_near`` the
    number of near words.
    """
    words = count_words(docs, shortest, text).where(F.col("n") >= least).checkpoint()
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = follow_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
