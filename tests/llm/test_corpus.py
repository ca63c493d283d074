"""Corpus operators against plain Python on small tables, with nulls, ties and empty texts."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from rechargescope.llm import embedding_links, exact_copies, fm_index, mixing, packing, shingle_links, suffix_arrays

WORDS = [f"w{i}" for i in range(60)]
TEXTS = [" ".join(WORDS), None, "", " ".join(WORDS), " ".join(WORDS[:58]), "one two", " ".join(f"x{i}" for i in range(70))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, keep_id string").cache()


def test_exact_copies(docs):
    rows = {r["doc_id"]: r for r in exact_copies.mark_copies(docs).collect()}
    assert [rows[i]["keep_id"] for i in range(7)] == [3, 2, 2, 3, 4, 5, 6]
    assert sorted(r["doc_id"] for r in exact_copies.drop_copies(docs).collect()) == [2, 3, 4, 5, 6]


def test_shingle_groups(docs):
    rows = {r["doc_id"]: r for r in shingle_links.jaccard_groups(docs).collect()}
    assert [rows[i]["component_id"] for i in range(7)] == [0, 1, 2, 0, 0, 5, 6]
    assert [rows[i]["n_shingles"] for i in range(7)] == [56, 0, 0, 56, 54, 1, 66]


def test_repeated_words_leave_the_first(docs):
    rows = {r["doc_id"]: r["n_removed"] for r in fm_index.remove_repeated_words(docs).collect()}
    assert [rows[i] for i in range(7)] == [0, 0, 0, 60, 58, 0, 0]


def test_repeated_strings_across_several_suffix_arrays():
    from rechargescope.llm.repeats import Shard

    data = np.frombuffer(b"abcdefgh" b"xxcdefgh" b"12345678", np.uint8)
    shard = Shard(data, np.array([0, 8, 16, 24]), np.array([5, 5, 5]), np.array([1, 1, 1]))
    want = [False, False, True, True, True] * 2 + [False] * 5
    for size in (8, 1000):
        assert suffix_arrays.strings_elsewhere(shard, 4, size).tolist() == want


def test_embedding_links(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (3, [1.0, 0.0], 2), (4, None, 1), (5, [0.0, 0.0], 1), (6, [1.0, 0.0], 1), (7, [0.0, 1.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    for block in (1, 100):
        got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_links.link_embeddings(vectors, block=block).collect()}
        assert got == {1: (2, 1), 2: (2, 1), 3: (0, 3), 4: (0, 4), 5: (0, 5), 6: (2, 1), 7: (0, 7)}


def test_length_buckets_waste_least():
    assert packing.best_boundaries(np.array([1, 2, 10, 11]), np.array([5, 5, 5, 5]), 2).tolist() == [2, 11]


def test_sources_keep_their_share_within_a_block(spark):
    sizes = {"a": 3000, "b": 900, None: 100}
    docs = spark.createDataFrame([(i, s, f"text {i}") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))], "doc_id long, source string, text string")
    weights = spark.createDataFrame([("a", 6.0), ("b", 3.0), (None, 1.0)], "source string, weight double")
    block = 10
    slots = {}
    rows = mixing.mix_sources(docs, weights, block_rows=block, resolution=10).collect()
    for r in rows:
        slots.setdefault(r["mix_slot"], set()).add(r["source"])
    assert len(rows) == 4000 and all(len(s) == 1 for s in slots.values())
    for end in range(1, 91):
        for source, share in (("a", 0.6), ("b", 0.3), (None, 0.1)):
            assert abs(sum(slots[i] == {source} for i in range(end)) - share * end) < 1

    stream = mixing.mixed_stream(docs, weights, block_rows=block, resolution=10)
    want = [r["doc_id"] for r in sorted(rows, key=lambda r: r["mix_position"])]
    assert [r["doc_id"] for r in stream.collect()] == want and stream.columns == docs.columns


def test_a_large_source_keeps_its_share_beside_many_small_ones(spark):
    docs = spark.createDataFrame([(i, "big" if i < 2000 else f"small {i}") for i in range(3000)], "doc_id long, source string")
    weights = spark.createDataFrame([("big", 0.9)] + [(f"small {i}", 0.0001) for i in range(2000, 3000)], "source string, weight double")
    rows = mixing.mix_sources(docs, weights, block_rows=1).collect()
    big = sorted(r["mix_slot"] for r in rows if r["source"] == "big")
    assert len(big) == 2000 and len({r["mix_slot"] for r in rows}) == 3000
    assert all(i - 1 < 0.9 * slot and 0.9 * (slot + 1) < i + 2 for i, slot in enumerate(big))


def test_shares_do_not_drift_over_a_long_stream(spark):
    shares = {"a": 0.12344, "b": 0.20046, "c": 0.30045, "d": 0.37565}
    docs = spark.range(80_000).selectExpr("id AS doc_id", "substr('abcd', 1 + id % 4, 1) AS source")
    weights = spark.createDataFrame(list(shares.items()), "source string, weight double")
    stream = sorted((r["mix_slot"], r["source"]) for r in mixing.mix_sources(docs, weights, block_rows=1).collect())
    placed = dict.fromkeys(shares, 0)
    for end, (slot, source) in enumerate(stream[:50_000], 1):
        placed[source] += 1
        assert slot == end - 1 and all(abs(placed[s] - share * end) < 2 for s, share in shares.items())


def test_mixed_stream_keeps_every_row(spark):
    # Repeated ids, and a source without a weight.
    docs = spark.createDataFrame([(i % 50, "ab"[i % 2]) for i in range(200)] + [(7, "c"), (8, "c")], "doc_id long, source string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    rows = [tuple(r) for r in mixing.mixed_stream(docs, weights).collect()]
    assert sorted(rows) == sorted(tuple(r) for r in docs.collect()) and {s for _, s in rows[-2:]} == {"c"}
    assert mixing.mixed_stream(docs.limit(0)).count() == 0


def test_batches_hold_every_document_once(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 37)) for i in range(500)] + [(900, None)], "doc_id long, text string")
    rows = packing.pack(docs, buckets=4, tokens_per_batch=100).collect()
    places = {(r["bucket_tokens"], r["batch"], r["row_in_batch"]) for r in rows}
    assert len(rows) == len(places) == 501 and all(r["padding"] >= 0 for r in rows)
    assert all((r["row_in_batch"] + 1) * r["bucket_tokens"] <= 100 for r in rows)


def test_batches_fill_in_the_order_of_the_mixed_stream(spark):
    docs = spark.createDataFrame([(i, "b" if i % 10 else "a", "x" * (1 + i % 2)) for i in range(2000)], "doc_id long, source string, text string")
    mixed = corpus_pipeline.mixed(spark, docs, "").cache()
    rows = corpus_pipeline.packed(spark, mixed, "").collect()
    stream = {r["doc_id"]: i for i, r in enumerate(mixed.collect())}
    assert len(rows) == len(stream) == 2000
    for tokens in (1, 2):
        bucket = sorted((r["batch"], r["row_in_batch"], stream[r["doc_id"]]) for r in rows if r["bucket_tokens"] == tokens)
        assert len(bucket) == 1000 and [at for _, _, at in bucket] == sorted(at for _, _, at in bucket)


def test_batches_take_documents_without_an_order_last(spark):
    docs = spark.createDataFrame([(i, "x", None if i % 3 else 1000 - i) for i in range(300)], "doc_id long, text string, place long")
    rows = sorted(packing.pack(docs, tokens_per_batch=7, order="place").collect(), key=lambda r: (r["batch"], r["row_in_batch"]))
    assert [r["doc_id"] for r in rows[:100]] == list(range(297, -1, -3)) and len({r["doc_id"] for r in rows}) == 300


def test_shingle_groups_equal_brute_force(spark):
    """Texts around the threshold, made up from three originals by changing words, in groups of forty."""
    random = np.random.default_rng(5)
    originals = [[f"w{x}" for x in random.integers(0, 5000, 150)] for _ in range(3)]
    texts = []
    for i in range(120):
        words = list(originals[i % 3])
        for at in random.integers(0, 150, i % 5):
            words[at] = f"x{random.integers(0, 10**9)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    found = shingle_links.jaccard_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(component))


def test_close_sets_are_joined_without_a_row_for_each_pair():
    """Sets that lack a few entries of one key's common ones; those of the other key have nothing in common."""
    random = np.random.default_rng(8)
    sets = [np.sort(random.choice(1000, 950, replace=False)) for _ in range(150)] + [np.arange(950) + 1000 * i for i in range(1, 4)]
    ids, sizes, key = np.arange(len(sets)) + 500, np.full(len(sets), 950), np.repeat([0, 1], [150, 3])
    maps = shingle_links.Bitmaps(shingle_links.bitmaps(np.concatenate(sets), np.cumsum([0, *sizes])))

    def judge(i, j):
        return np.array([shingle_links.are_similar(sets[a], sets[b], 80) for a, b in zip(i, j, strict=True)])

    root = shingle_links.join_close(np.arange(len(sets)), key, sizes, ids, maps, 80, judge)
    pairs = shingle_links.joined_ids(ids, root)
    assert pairs.column("a").to_pylist() == list(range(501, 650)) and set(pairs.column("b").to_pylist()) == {500}


def test_bitmaps_never_differ_in_more_bits_than_entries():
    random = np.random.default_rng(6)
    sets = [np.unique(random.integers(0, 400, size)) for size in random.integers(200, 400, 50)]
    maps = shingle_links.Bitmaps(shingle_links.bitmaps(np.concatenate(sets), np.cumsum([0, *map(len, sets)])))
    i, j = np.triu_indices(len(sets), 1)
    assert (maps.apart(i, maps, j) <= [len(np.setxor1d(sets[a], sets[b])) for a, b in zip(i, j, strict=True)]).all()
