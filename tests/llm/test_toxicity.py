"""Toxicity scores on held-out documents and on odd tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rechargescope.llm import toxicity

SCHEMA = "doc_id long, text string, toxic string"
#: Made-up insults for the test.
INSULTS = ["grumblewort", "snotfink", "blatherskite"]


def made_up_texts(n=600):
    random = np.random.default_rng(8)
    rows = []
    for i in range(n):
        words = [f"w{x}ord" for x in random.integers(0, 300, random.integers(5, 60))] + ["plain", "text"]
        bad = i % 4 == 0
        for _ in range(3 * bad):
            words.insert(random.integers(0, len(words)), INSULTS[random.integers(0, 3)] + random.choice(["", "s", "ish!"]))
        rows.append((i, " ".join(words), int(bad)))
    return rows


def scores(spark, rows, labels):
    docs = spark.createDataFrame([(i, t, "a clashing column") for i, t in rows], SCHEMA)
    return {r["doc_id"]: r for r in toxicity.score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}


def test_held_out_documents_are_told_apart(spark):
    rows = made_up_texts()
    # Half of the labels are missing, some are null, unknown, or for documents that don't exist; the rows hold odd texts too.
    labels = [(i, 1, bad) for i, _, bad in rows if i % 2 == 0 or i % 3 == 0] + [(1, 0, None), (5, 0, 7), (99_999, 0, 1), (None, 0, 1)]
    odd = [(1000, None), (1001, ""), (1002, "w1ord " * 300_000), (1003, "w1ord " * 300_000 + "snotfink " * 9), (1004, rows[0][1]), (None, rows[0][1])]
    got = scores(spark, [r[:2] for r in rows] + odd, labels)
    held = [(got[i]["predicted"], bad) for i, _, bad in rows if got[i]["held_out"]]
    assert 90 < len(held) < 150 and np.mean([p == bad for p, bad in held]) > 0.97
    assert got[1000]["score"] == got[1001]["score"] < 0.5 and got[1002]["predicted"] == 0
    assert got[1004]["score"] == got[None]["score"] == got[0]["score"] > 0.5


def test_without_labels_nothing_is_toxic(spark):
    rows = [(1, "some text"), (2, None)]
    assert {r["score"] for r in scores(spark, rows, []).values()} == {0.0}
    assert scores(spark, [], []) == {}


def test_labels_of_held_out_documents_change_nothing(spark):
    rows = made_up_texts(200)
    labels = [(i, 0, bad) for i, _, bad in rows]
    first = scores(spark, [r[:2] for r in rows], labels)
    turned = scores(spark, [r[:2] for r in rows], [(i, q, 1 - bad if first[i]["held_out"] else bad) for i, q, bad in labels])
    assert {i: r["score"] for i, r in first.items()} == {i: r["score"] for i, r in turned.items()}


def test_dependent_voters_do_not_outvote_an_independent_one():
    """Ten copies of one weak voter count about as much as one."""
    random = np.random.default_rng(4)
    truth = random.random(4000) < 0.3
    weak, good = (np.where(random.random(4000) < right, truth, ~truth) for right in (0.65, 0.95))
    votes = np.column_stack([good, good ^ (random.random(4000) < 0.02)] + [weak] * 10).astype(float)
    labels = np.where(random.random(4000) < 0.1, truth, np.nan)
    assert np.mean((toxicity.believed(votes, labels) > 0.5) == truth) > 0.93


def test_patterns():
    data, offsets = toxicity.text_bytes(pa.array(["YOU!! i*t sooo", "", None, "you. it so"]))
    assert toxicity.patterns(data, offsets).tolist() == [[2, 1, 1, 1], [0] * 4, [0] * 4, [0] * 4]
