"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from rechargescope.llm import spelling


def apart_by_one(a, b):
    """By trying every deletion and every replacement."""
    shorter, longer = sorted((a, b), key=len)
    if len(longer) == len(shorter) + 1:
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
    return len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1


def brute_force(texts, least_length=6, least_count=5, times=5):
    words = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in words.items() if len(w) >= least_length and n >= least_count}
    near = {w: [v for v in words if apart_by_one(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= times * words[w] else None
    rows = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (words[w], len(near[w]), form[w], words.get(form[w]), root)
    return rows


def texts():
    """Made-up words of few letters, so that many are near each other, some of them very frequent; and odd texts."""
    random = np.random.default_rng(3)
    bases = ["".join(random.choice(list("abenté"), 7)) for _ in range(25)]
    out = [None, "", "  ", "e" * 300 + " " + "e" * 301, ("e" * 300 + " " + "e" * 299 + " ") * 5, "Banane bananE BANANE banane Éclair éclairs éclair éclair"]
    for _ in range(700):
        word = list(bases[int(random.integers(0, 25) ** 2 / 25)])
        if random.random() < 0.35:
            at = random.integers(0, 7)
            word[at : at + random.integers(0, 2)] = random.choice(list("abenté"), random.integers(0, 2))
        out.append("".join(word) + ", " + bases[0].upper())
    chains = [w for i in "bcdfg" for w, n in ((f"{i}arrot", 5), (f"{i}arrots", 30), (f"{i}arrotss", 160)) for _ in range(n)]
    return out + out[-300:] + [" ".join(chains), "carrots " * 150_000]


@pytest.mark.parametrize("tile_words", [3, 1000])
def test_variants_equal_brute_force(spark, tile_words):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "word", 1) for i, t in enumerate(rows)], "doc_id long, text string, word string, n int")
    got = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling.spelling_variants(docs, tile_words=tile_words).collect()}
    want = brute_force(rows)
    assert got == want
    assert sum(r[2] is not None for r in want.values()) > 8 and any(r[2] != r[4] for r in want.values() if r[2])


def test_no_texts_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
