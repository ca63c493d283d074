"""The dataset manifest against a plain recursive tree over the same rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from rechargescope.llm import merkle

SCHEMA = "doc_id long, lang string, text string, digest string, tree string, at long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def plain_tree(nodes):
    """Root and each leaf's siblings, by hashing level after level."""
    siblings, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    siblings[leaf] += [nodes[j] for j in run if j != i]
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], siblings


def expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append(row)
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    made = {}
    for name in names:
        group = sorted(trees[name], key=lambda r: (r[0] is not None, r[0] or 0, bytes.fromhex(leaf_of(r))))
        made[name] = (group, *plain_tree([leaf_of(r) for r in group]))
    root, above = plain_tree([made[name][1] for name in names])
    return sorted((str(r[0]), leaf_of(r), made[name][1], root, "".join(own + above[i]))
                  for i, name in enumerate(names) for r, own in zip(made[name][0], made[name][2], strict=True))


# Sizes around the blocks of four leaves that the test uses; null, empty and non-ASCII trees and texts; repeated ids and rows.
CASES = {
    "one": [(1, "en", "a")],
    "odd": [(i, "en", f"text {i}") for i in range(5)] + [(9, None, None), (10, "", ""), (None, "en", "no id")],
    "layers": [(i, ["de", "en", "é"][i % 7 % 3], "x" * i) for i in range(90)] + [(3, "en", "again"), (3, "en", "again")],
    "seventeen": [(i, "en", None) for i in range(17)],
}


@pytest.mark.parametrize("case", CASES)
def test_manifest_equals_a_plain_tree(spark, case):
    rows = CASES[case]
    docs = spark.createDataFrame([(*r, "other", "columns", 1) for r in rows], SCHEMA)
    made = merkle.fold(merkle.manifest(docs, ["doc_id", "lang", "text"], height=2)).collect()
    assert sorted((str(r["doc_id"]), r["leaf"].hex(), r["subroot"].hex(), r["root"].hex(), r["witness"].hex()) for r in made) == expected(rows)
    assert all(r["folded_root"] == r["root"] for r in made)


def test_a_changed_row_is_found(spark):
    docs = spark.createDataFrame([(i, "en", f"text {i}", "", "", 0) for i in range(40)], SCHEMA)
    claimed = merkle.leaf_digest([F.col("doc_id"), F.when(F.col("doc_id") == 7, F.lit("text 8")).otherwise(F.col("text"))])
    rows = merkle.fold(merkle.manifest(docs, ["doc_id", "text"], keep={"claimed": claimed}), "claimed").collect()
    assert [r["doc_id"] for r in rows if r["folded_root"] != r["root"]] == [7]


def test_an_empty_table_has_no_rows(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA), ["doc_id", "text"]).count() == 0
