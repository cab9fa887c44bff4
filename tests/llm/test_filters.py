"""Quality, toxicity and URL filters on small made-up texts, and their exact counts against plain Python."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shiprisk.llm import licenses, quality_classifier, quality_rules, toxicity, urls


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents: plain ones, ones in capitals (bad), and ones with a made-up insult (toxic)."""
    rng, rows, marks = random.Random(3), [], []
    for i in range(400):
        words = ["".join(rng.choices(["ba", "ko", "ri", "te", "lum"], k=rng.randint(1, 3))) for _ in range(80)]
        bad, toxic = i % 4 == 1, i % 4 == 2
        if toxic:
            words[rng.randrange(80)] = rng.choice(["zorgface", "zorghead,"])
        rows.append((i, " ".join(w.upper() + "!!" for w in words) if bad else " ".join(words), "extra"))
        marks.append((i, int(not bad), int(toxic)))
    rows += [(1000, None, None), (1001, "", None), (1002, "word " * 300_000, None), (1003, rows[0][1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    return docs, spark.createDataFrame(marks, "doc_id long, quality int, toxic int")


def test_quality_classifier_ranks_held_out_rows(corpus):
    docs, labels = corpus
    network = quality_classifier.fit_classifier(docs, labels, usable=F.col("doc_id") % 5 != 0)
    rows = {r["doc_id"]: r for r in quality_classifier.score_quality(docs, network).collect()}
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows.values())
    held = [(rows[r["doc_id"]]["predicted"], r["quality"]) for r in labels.where("doc_id % 5 = 0").collect()]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)
    assert rows[0]["score"] == rows[1003]["score"] and rows[1000]["score"] == rows[1001]["score"]


def test_without_labels_of_both_classes(corpus):
    docs, labels = corpus
    only = labels.where("quality = 1 and toxic = 0")
    assert {r["score"] for r in quality_classifier.score_quality(docs, quality_classifier.fit_classifier(docs, only)).collect()} == {0.5}
    assert quality_rules.keep_good(docs, quality_rules.fit_ngram_model(docs, only)).where("doc_id < 1000").count() == 400
    assert toxicity.keep_clean(docs, toxicity.fit_chain(docs, only)).count() == docs.count()


def test_toxicity_finds_held_out_rows(corpus):
    docs, labels = corpus
    chain = toxicity.fit_chain(docs, labels, usable=F.col("doc_id") % 5 != 0)
    found = {r["doc_id"] for r in toxicity.score_toxicity(docs, chain).where("toxic").collect()}
    assert found == {r["doc_id"] for r in labels.where("toxic = 1").collect()}
    kept = toxicity.keep_clean(docs, chain)
    assert kept.columns == docs.columns and kept.count() == docs.count() - len(found)


def test_base_counts_match_a_plain_count():
    texts = ["", "a b c", "a b c a b c x", "l one\nl one\n \n \nl one\nother", "x x x x x", "é# ü$ <a> | b c", "p q r s " * 20]
    got = list(zip(*[c.tolist() for c in quality_rules.base_counts([t.encode() for t in texts])]))
    for t, (n, chars, signs, lines, repeats, failed) in zip(texts, got):
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        times = Counter(zip(words, words[1:], words[2:]))
        hit = {i + k for i in range(len(words) - 2) for k in range(3) if times[tuple(words[i:i + 3])] > 1}
        full = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (n, chars, signs) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)))
        assert (lines, repeats) == (len(full) - len(set(full)), len(hit))
        assert failed == (n < 50 or 100 * len(hit) > 50 * n)


def test_quality_rules_drop_bad_rows_only(corpus):
    docs, labels = corpus
    model = quality_rules.fit_ngram_model(docs, labels, usable=F.col("doc_id") % 5 != 0)
    kept = {r["doc_id"] for r in quality_rules.apply_rules(docs, model).where("kept").collect()}
    good = {r["doc_id"] for r in labels.where("quality = 1").collect()}
    assert not kept & {1000, 1001, 1002} and len((kept - {1003}) ^ good) <= 4


def test_url_rules_and_verdicts(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    rows = [("http://A.Example.NET/en/x?q=/", "example.net/en/", "allow"), ("https://b.net/", "net/", "block"),
            ("https://b.net", None, None), ("http://x.org/fr/1", "org/fr/", "allow"), ("http://xorg/fr/1", None, None),
            ("http://notexample.net/en/", "net/", "block"), (None, None, None), ("no address", None, None), ("", None, None)]
    pages = spark.createDataFrame([(i, u, "x") for i, (u, _, _) in enumerate(rows)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in urls.judge_urls(pages, rules).collect()}
    assert len(got) == len(rows) and (got[0]["host"], got[0]["path"]) == ("a.example.net", "/en/x")
    assert all(got[i]["rule"] == rule and (got[i]["verdict"] == verdict or not rule) for i, (_, rule, verdict) in enumerate(rows))
    assert (got[6]["host"], got[6]["path"]) == ("", "") and {r["verdict"] for r in got.values()} <= {"allow", "block"}
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_url_verdicts_vary_within_a_suffix(spark):
    rng = random.Random(6)
    # Made-up pages: nine in ten blocked ones have long numbers, and as many allowed ones have none.
    page = lambda top, part, long: f"http://site.{top}/{part}/{rng.randrange(10**15, 10**16) if long else 'ab'}"
    rows = [page(top, part, (i % 10 > 0) == (top == "com")) for i in range(200) for top, part in (("com", "de"), ("org", "fr"))]
    rows += [page(top, "en", i % 2) for i in range(20) for top in ("com", "org")]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    got = urls.judge_urls(pages, {"com/de/": "block", "org/fr/": "allow"}).where("rule is null").collect()
    assert len(got) == 40 and len({(r["host"], r["verdict"]) for r in got}) == 4


def test_licenses_are_found_wherever_they_stand(spark):
    rng = random.Random(5)
    fill = lambda n: " ".join(rng.choices(["alpha", "beta", "gamma", "the", "license", "under"], k=n))
    rows = [(i, f"{fill(i)} {notice.upper() if i % 2 else notice}\n{fill(50)}", name)
            for i, (name, notice) in enumerate(licenses.TEMPLATES * 12)]
    docs = spark.createDataFrame(rows + [(900, None, ""), (901, "", ""), (902, fill(500), "")], "doc_id long, text string, license string")
    got = {(r["doc_id"], r["license"], r["first_word"]) for r in licenses.scan_licenses(docs).collect()}
    assert got == {(i, name, i) for i, _, name in rows}
    with pytest.raises(ValueError):
        licenses.Scanner([("short", "too few words")])


def test_licenses_are_found_in_comments():
    notices = {"MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy", "of this software and associated documentation files (the \"Software\"), to deal"],
               "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without", "modification, are permitted provided that the following conditions are met:"]}
    scanner = licenses.Scanner(licenses.TEMPLATES)
    for mark in ("#", "*", "//", "##########"):
        for name, lines in notices.items():
            text = "".join(f"{mark} {line}\n" for line in ["Some program", mark, *lines])
            # The marks before the notice count as words.
            assert scanner.scan([b"", text.encode()]) == [[], [(name, 1.0, 6)]]


def test_common_licenses_are_told_apart():
    gnu = """This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by
        the Free Software Foundation, either version {2} of the License, or (at your option) any later version."""
    texts = {
        gnu.format("program", "General Public License", "3"): ["GPL-3.0"],
        gnu.format("program", "General Public License", "2"): ["GPL-2.0"],
        gnu.format("library", "Lesser General Public License", "2.1"): ["LGPL-2.1"],
        gnu.format("program", "Affero General Public License", "3"): ["AGPL-3.0"],
        "This project is licensed under the MIT License - see the file": ["MIT"],
        "Distributed under the terms of the MIT license.": ["MIT"],
        "Licensed under the Apache License, Version 1.1": [],
        "The code is distributed under the GPLv3.": ["GPL-3.0"],
        "It is available under the GNU LGPL v2.1 only": ["LGPL-2.1"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "Text is available under CC BY 4.0, pictures are not": ["CC-BY-4.0"],
        dict(licenses.TEMPLATES[::-1])["ISC"]: ["ISC"],
        licenses._BSD_TWO + licenses._BSD_END: ["BSD-2-Clause"],
        "MIT is a university and the license of the car is under the seat": [],
    }
    found = licenses.Scanner(licenses.TEMPLATES + licenses.short_notices()).scan([t.encode() for t in texts])
    assert [[name for name, _, _ in f] for f in found] == list(texts.values())
