"""Corpus operators against brute force over small random tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from rechargescope.llm import embedding_links, exact_copies, fm_index, mixing, packing, quality, repeats, suffix_arrays, url_rules, warc


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def odd_texts():
    """Random texts of few words that share passages, copies, and texts that are null, blank, periodic or very long."""
    random = np.random.default_rng(12)
    passages = [[f"p{k}é{x}" for x in random.integers(0, 50, n)] for k, n in enumerate((19, 20, 21, 45, 70))]
    texts = [None, "", " ", "\n\t ", " " * 3000, "ab " * 900, "ab " * 900, "x" * 199, "x" * 200, "y" * 201, "word " * 19, "word " * 20, "word " * 21]
    for i in range(40):
        words = [f"w{x}" for x in random.integers(0, 4000, random.integers(0, 60))]
        for passage in itertools.compress(passages, random.random(5) < 0.3):
            at = random.integers(0, len(words) + 1)
            words[at:at] = passage
        texts.append(" ".join(words))
    return texts + texts[15:20] + [" ".join(f"z{x}" for x in range(60_000))]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns named like those of the results, and ids that don't follow the order of the rows."""
    texts = odd_texts()
    rows = [((i * 37) % len(texts), t, "mine", 5, 6) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, kept string, batch int, n_tokens int").cache()
    return frame, {r[0]: r[1] or "" for r in rows}


def test_exact_copies(docs):
    frame, texts = docs
    groups = {}
    for i, t in texts.items():
        groups.setdefault(t, []).append(i)
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in exact_copies.mark_copies(frame, most_frequent=3).collect()}
    assert got == {i: (max(groups[t]), len(groups[t]), i == max(groups[t]), sha(t)) for i, t in texts.items()}


def test_repeated_words(docs):
    frame, texts = docs
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t) for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 19):
            first.setdefault(tuple(words[i][at : at + 20]), (i, at))
    want = {}
    for i, own in words.items():
        gone = set()
        for at in range(len(own) - 19):
            if first[tuple(own[at : at + 20])] != (i, at):
                gone |= set(range(at, at + 20))
        want[i] = (len(own), len(gone), sha(" ".join(w for k, w in enumerate(own) if k not in gone)))
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in fm_index.remove_repeated_words(frame).collect()}
    assert got == want and sum(n > 0 for _, n, _ in want.values()) > 10


def test_repeated_strings(docs):
    frame, texts = docs
    data = {i: t.encode() for i, t in texts.items()}
    seen = Counter(hash(t[at : at + 200]) for t in data.values() for at in range(len(t) - 199))
    want = {}
    for i, own in data.items():
        gone = np.zeros(len(own) + 1, bool)
        for at in range(len(own) - 199):
            if seen[hash(own[at : at + 200])] > 1:
                gone[at : at + 200] = True
        want[i] = (len(own), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()), sha(np.frombuffer(own, np.uint8)[~gone[:-1]].tobytes()))
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in suffix_arrays.remove_repeated_strings(frame).collect()}
    assert got == want


def test_strings_are_compared_up_to_their_length():
    """Suffixes of a small alphabet share a rank exactly when their first symbols are equal."""
    symbols = np.random.default_rng(3).integers(0, 2, 300)
    for depth in (1, 3, 5, 12, 200):
        order, rank = suffix_arrays.suffix_order(symbols, depth)
        heads = [tuple(symbols[at : at + depth]) for at in range(len(symbols))]
        assert [heads[at] for at in order] == sorted(heads)
        assert rank.tolist() == [sorted(heads).index(h) for h in heads]


def test_shards_do_not_grow_with_the_corpus(spark, monkeypatch):
    """Made-up texts, each of which occurs twice with another end."""
    letters = np.random.default_rng(4).integers(97, 123, (400, 600), dtype=np.uint8)
    rows = [(i, letters[i // 2].tobytes().decode() + str(i)) for i in range(800)]

    def search(shard):
        if len(shard.data) > 30_000:
            raise ValueError(f"a shard of {len(shard.data)} bytes")
        return np.ones(shard.windows.sum(), bool)

    monkeypatch.setattr(repeats, "SHARD_SYMBOLS", 1000)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert repeats.repeated_spans(frame, repeats.Units(suffix_arrays.read_bytes, 200, 48), search, first_stays=False).count() == 800


def test_periodic_text_has_few_stretches():
    """All windows keep their place, and text that repeats itself has a key that occurs more than once."""
    for text, most in ((b" " * 20_000, 30), (b"abcdefg" * 3000, 30), (b"y" * 201, 2)):
        symbols, _, _, first = suffix_arrays.read_bytes(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        key, _, owner, start, windows = repeats.stretches(symbols, first, 200, 48)
        assert 2 <= len(key) <= most and len(set(key)) == 1 and not owner.any()
        assert start.tolist() == [0, *np.cumsum(windows)[:-1]] and windows.sum() == len(text) - 199


def test_url_rules(spark):
    """Made-up rules and urls; of the rules that fit, the longest decides."""
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("www.a.com", "/x/", "allow"), ("net", "/es", "block"), ("b.net", "/", "allow")]
    hosts = ["a.com", "www.a.com", "WWW.A.com", "ba.com", "b.net", "c.b.net", "net", "com", "", "é.net"]
    urls = [None, "", "no scheme/x/", "http://"] + [f"http://{h}{p}" for h in hosts for p in ("", "/", "/x", "/x/", "/x/y?z#k", "?/x/", "#/x/", "/es/x", "/ES")]
    got = {r["page_id"]: r for r in url_rules.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fit = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want = max(fit)[2:] if fit else (None, "allow")
        assert (got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) == (host, path, *want), url


def test_archive_round_trip(spark):
    html = [None, "", "short", "short", "é" * 50, "é" * 50, "x" * 99, "x" * 99, "x" * 100, "x" * 100, "x" * 100, "long " * 400_000, "\r\n\r\nWARC/1.0\r\n" * 20]
    rows = [(50 - i, f"http://h/{i}", t) for i, t in enumerate(html)]
    got = {r["page_id"]: tuple(r)[1:] for r in warc.archive_round_trip(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    first = {}
    for page, _, t in sorted(rows):
        first.setdefault(t or "", page)
    want = {}
    for page, _, t in rows:
        data = (t or "").encode()
        again = len(data) >= 100 and first[t] != page
        want[page] = (len(data), sha(data), "revisit" if again else "response", first[t] if again else None)
    assert got == want
    assert warc.archive_round_trip(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_quality_of_held_out_documents(spark):
    """Made-up labels: texts of sentences are good, those of shouted or repeated words are not."""
    random = np.random.default_rng(2)
    rows = []
    for i in range(500):
        words = [f"{chr(97 + x % 26)}{x}word" for x in random.integers(0, 900, random.integers(8, 80))]
        good = i % 3 > 0
        text = ". ".join(" ".join(words[k : k + 7]).capitalize() for k in range(0, len(words), 7)) if good else " ".join([words[0].upper() + "!!"] * len(words))
        rows.append((i, text, int(good)))
    odd = [(900, None), (901, ""), (902, rows[1][1])]
    frame = spark.createDataFrame([r[:2] for r in rows] + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(i, good) for i, _, good in rows] + [(3, None), (900, 5)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality.score_quality(frame, labels).collect()}
    held = [got[i]["predicted"] == good for i, _, good in rows if got[i]["held_out"]]
    assert len(held) > 120 and np.mean(held) > 0.97
    assert got[900]["score"] == got[901]["score"] and got[902]["score"] == got[1]["score"]


def test_length_buckets_equal_the_best_of_all(spark):
    random = np.random.default_rng(7)
    for n in (1, 2, 6, 9):
        tops, counts = np.sort(random.choice(100, n, replace=False)) + 1, random.integers(1, 20, n)
        for buckets in (1, 2, 4):
            def padded(ends):
                return sum(c * min(e for e in ends if e >= t) for t, c in zip(tops, counts, strict=True))
            best = min(padded((*ends, tops[-1])) for k in range(buckets) for ends in itertools.combinations(tops[:-1], k))
            assert padded(packing.best_boundaries(tops, counts, buckets)) == best


def test_buckets_are_as_long_as_a_document(spark):
    rows = spark.createDataFrame([(i, "x" * (20_001 if i % 3 else 7 + i % 2)) for i in range(90)], "doc_id long, text string")
    assert {r["padding"] for r in packing.pack(rows, buckets=3).collect()} == {0}


def test_columns_named_like_results_are_replaced(spark, docs):
    frame, texts = docs
    packed = packing.pack(frame)
    assert packed.columns == ["doc_id", "text", "kept", "n_tokens", "bucket_tokens", "batch", "row_in_batch", "padding"]
    assert {r["doc_id"]: r["n_tokens"] for r in packed.collect()} == {i: len(t.encode()) for i, t in texts.items()}
    mixed = mixing.mixed_stream(frame.selectExpr("doc_id", "kept AS source", "batch AS mix_order"), order="mix_order")
    assert mixed.columns == ["doc_id", "source", "mix_order"] and mixed.select("mix_order").distinct().count() == len(texts)


def test_embedding_links(spark):
    random = np.random.default_rng(9)
    centres = random.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + random.normal(size=12) * random.choice([0.05, 0.2, 0.3])).tolist(), int(i % 6 // 2) if i % 11 else None) for i in range(150)]
    rows += [(200, None, 1), (201, [0.0] * 12, 1), (202, [float("nan")] * 12, 1), (203, [None] * 12, 1), (204, rows[1][1], 0), (205, rows[1][1], 0)]
    usable = {i: (np.array(v), label) for i, v, label in rows if label is not None and i not in range(200, 204)}
    links = {i: [j for j, (w, other) in usable.items() if j != i and other == label and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.93]
             for i, (v, label) in usable.items()}
    component = {i: i for i, _, _ in rows}
    for _ in rows:
        component |= {i: min([component[i], *(component[j] for j in near)]) for i, near in links.items()}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for block in (7, 1000):
        got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in embedding_links.link_embeddings(vectors, block=block).collect()}
        assert got == {i: (len(links.get(i, [])), component[i], component[i] == i) for i, _, _ in rows}


def test_pipeline_keeps_one_of_each_good_text(spark, tmp_path):
    """Made-up documents in which every fifth is shouted; copies and near copies of others follow."""
    random = np.random.default_rng(1)
    words = [[f"k{x}w" for x in random.integers(0, 10**6, 120)] for _ in range(400)]
    texts = [" ".join(w) if i % 5 else " ".join(["BAD!!"] * 120) for i, w in enumerate(words)]
    texts += texts[1:4] + [" ".join(words[i][:-2] + ["other", "end"]) for i in (6, 7, 8)]
    rows = [(i, "en", f"source {i % 3}", len(t), t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, lang string, source string, n_chars int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = [r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    want = {i for i in range(400) if i % 5} - {1, 2, 3} | {400, 401, 402}
    assert sorted(kept) == sorted(want)
