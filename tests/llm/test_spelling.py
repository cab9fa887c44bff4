"""Spelling variants against all single edits of small made-up words."""

import random
from collections import Counter

from shiprisk.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_match_all_pairs(spark):
    rng, counts = random.Random(3), Counter()
    for stem in ("shipment", "ñcilladó", "aaaaaaaa", "delivery", "ßtraßenÿ"):
        counts[stem] += 300
        word = stem
        for n in (25, 2, 1):  # made-up slips of slips
            for _ in range(6):
                at, letter = rng.randrange(len(word)), rng.choice("aeñsÿÉ")
                slip = rng.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]])
                counts[slip] += n
            word = slip
    texts = [w.upper() if w.isascii() and i % 2 else w for w, n in counts.items() for i in range(n)]
    rng.shuffle(texts)
    rows = [(i, " ".join(texts[i:i + 50]) + ". 7short, x_", "w", 1) for i in range(0, len(texts), 50)] + [(None, None, "w", 1), (1, "", "w", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, n int")
    words = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    want = {}
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        want[w] = (form[w], root, n, len(near[w]), words[form[w]] if form[w] else None)
    got = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(docs).collect()}
    assert got == want
    assert any(f and root != f for f, root, *_ in want.values())
    assert spelling.group_variants(docs.limit(0)).count() == 0
