"""Near-duplicate documents by the exact Jaccard similarity of their 5-word shingles.

Two sets that are similar enough must share one of the first shingles of each,
in any order that all documents follow; frequent shingles come last in it.
Documents that share such a shingle and are of similar size form a tile.  In a
tile, hashed bitmaps bound from above how many shingles two documents can have
in common, and only pairs that pass have their sorted sets intersected.  A tile
first compares its members with one of them and then with a few others, which
joins groups of copies with a few comparisons a member.  Members that are still
in different components are then gathered into clusters, of all that the bitmaps
can't tell apart, and each cluster compares its members' sets with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargescope.llm.components import connected_components, link
from rechargescope.llm.shared import in_small_batches, stored
from rechargescope.llm.shared_keys import binary_pieces, repeated_keys
from rechargescope.llm.textarrays import LOWER, frequent_keys, gram_hashes, mix, ranges, row_groups, slices, span_hashes, text_bytes, words

WORDS = 5
LEAST_PERCENT = 80
#: Shingles that are counted as frequent at most; they only decide the order, so a missed one costs time and no result.
FREQUENT = 1 << 19
#: Members of a group that the others are compared with in the second round.
LEADERS = 16
_HASH = np.uint64((1 << 48) - 1)


def shingle_sets(column: pa.Array, n: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """48-bit hashes of the distinct shingles of each text, ascending within a text, and where each text's begin.

    A text of fewer than n words has one shingle, the whole sequence; one without words has none.
    """
    data, offsets = text_bytes(column)
    starts, ends, first = words(data, offsets)
    hashes, counts = span_hashes(LOWER[data], starts, ends), np.diff(first)
    grams = np.maximum(counts - n + 1, 0)
    values = gram_hashes(hashes, n)[ranges(first[:-1], grams)]
    owner = np.repeat(np.arange(len(counts)), grams)
    for size in range(1, n):
        short = np.flatnonzero(counts == size)
        whole = mix(gram_hashes(hashes, size)[first[short]] + np.uint64(size)) if len(short) else values[:0]
        values, owner = np.concatenate([values, whole]), np.concatenate([owner, short])
    key = np.sort((values & _HASH) | (owner.astype(np.uint64) << np.uint64(48)))
    key = key[np.diff(key, prepend=~key[:1]) != 0]
    return (key & _HASH).astype(np.int64), np.searchsorted(key >> np.uint64(48), np.arange(len(counts) + 1).astype(np.uint64))


def bitmaps(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """A bitmap per set, of two to four bits an entry: a power of two, 64 at least.

    A bit says whether an odd number of entries fall on it.  Entries that two
    sets have in common thus cancel out when their bitmaps are compared, and
    each bit that differs stands for at least one entry of one set only.
    """
    sizes = np.diff(first)
    width = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(2 * sizes, 1))).astype(np.int64))
    begin = np.cumsum(width) - width
    bits = np.bincount(np.repeat(begin, sizes) + (values & np.repeat(width - 1, sizes)), minlength=width.sum()) & 1
    return binary_pieces(np.packbits(bits.astype(bool), bitorder="little"), begin // 8, width // 8)


def may_link(size_a: np.ndarray, size_b: np.ndarray, apart: np.ndarray | int = 0, least: int = LEAST_PERCENT) -> np.ndarray:
    """Whether sets of these sizes can be similar enough when at least ``apart`` entries are in one of them only."""
    common = np.minimum((size_a + size_b - apart) // 2, np.minimum(size_a, size_b))
    return 100 * common >= least * (size_a + size_b - common)


class Bitmaps:
    """Bitmaps of many sets in one array of 64-bit words."""

    def __init__(self, column: pa.Array):
        data, offsets = text_bytes(column)
        self.words, self.first, self.width = data.view(np.uint64) if data.ctypes.data % 8 == 0 else np.frombuffer(data.tobytes(), np.uint64), offsets[:-1] // 8, np.diff(offsets) // 8

    def apart(self, i: np.ndarray, other: Bitmaps, j: np.ndarray) -> np.ndarray:
        """Bits that differ between sets i of self and j of other. A wider bitmap is folded to the narrower one's width."""
        out, wide_i, wide_j = np.zeros(len(i), np.int64), self.width[i], other.width[j]
        for w in np.unique(np.minimum(wide_i, wide_j)):
            here = np.flatnonzero(np.minimum(wide_i, wide_j) == w)
            for part in np.array_split(here, 1 + len(here) * w // (1 << 20)):
                sides = []
                for maps, index, widths in ((self, i[part], wide_i[part]), (other, j[part], wide_j[part])):
                    folded = maps.words[maps.first[index][:, None] + np.arange(w)]
                    # Sets of similar size differ by one doubling at most; the sizes rule out all others.
                    twice = widths > w
                    folded[twice] ^= maps.words[maps.first[index[twice]][:, None] + np.arange(w, 2 * w)]
                    sides.append(folded)
                out[part] = np.bitwise_count(sides[0] ^ sides[1]).sum(axis=1)
        return out


def frequent_shingles(docs: DataFrame, n: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that are in very many of all documents, ascending, and about how many."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, waiting = (np.empty(0, np.int64), np.empty(0, np.int64)), []
        for piece in slices(batches, "text"):
            waiting.append(shingle_sets(piece.column("text"), n)[0])
            if sum(map(len, waiting)) > most:
                kept, waiting = frequent_keys(kept, np.concatenate(waiting), most), []
        kept = frequent_keys(kept, np.concatenate([kept[0][:0], *waiting]), most)
        often = kept[1] > 1
        yield pa.RecordBatch.from_arrays([pa.array(kept[0][often]), pa.array(kept[1][often])], ["shingle", "seen"])

    top = docs.select("text").mapInArrow(count, "shingle long, seen long").groupBy("shingle").agg(F.sum("seen").alias("seen")).where(
        "seen > 2").orderBy(F.desc("seen"), "shingle").limit(most // 2).toArrow()
    order = np.argsort(top.column("shingle").to_numpy())
    return top.column("shingle").to_numpy()[order], top.column("seen").to_numpy()[order]


def shared_first_shingles(docs: DataFrame, n: int, least: int, most_frequent: int) -> DataFrame:
    """(key, doc_id, size) for those of a document's first shingles that are also among another's first ones."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, n, most_frequent))

    def first_ones(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        names, seen = frequent.value
        for piece in slices(batches, "text"):
            values, first = shingle_sets(piece.column("text"), n)
            sizes = np.diff(first)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            if len(names):
                at = np.minimum(np.searchsorted(names, values), len(names) - 1)
                rank = np.where(names[at] == values, seen[at], 0)
                values = values[np.argsort((owner << 40) + rank, kind="stable")]
            # A similar set holds this share of the entries at least, so it can't miss all of one more than the rest.
            needed = sizes - -(-least * sizes // 100) + (sizes > 0)
            taken = ranges(first[:-1], needed)
            ids = piece.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            yield values[taken], np.repeat(ids, needed), np.repeat(sizes, needed)

    return repeated_keys(docs.select("doc_id", "text"), first_ones, ["doc_id", "size"])


def whole_sets(docs: DataFrame, ids: DataFrame, n: int) -> DataFrame:
    """doc_id and entries, the whole set, of those documents that ``ids`` names."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            values, first = shingle_sets(piece.column("text"), n)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id").cast(pa.int64()), binary_pieces(values, first[:-1], np.diff(first))], ["doc_id", "entries"])

    return stored(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").mapInArrow(read, "doc_id long, entries binary"), "shingle_sets")


def are_similar(x: np.ndarray, y: np.ndarray, least: int) -> bool:
    """Whether two sets, each without repeats, have enough in common."""
    both = np.sort(np.concatenate([x, y]), kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= least * (len(x) + len(y) - common)


def similar(pairs: DataFrame, docs: DataFrame, n: int, least: int) -> DataFrame:
    """Those pairs (a, b) of documents whose whole sets are similar enough."""

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [are_similar(np.frombuffer(x.as_buffer(), np.int64), np.frombuffer(y.as_buffer(), np.int64), least)
                     for x, y in zip(batch.column("x"), batch.column("y"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(found, pa.bool_()))

    sets = whole_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), n)
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    return stored(both.select("a", "b", "x", "y").mapInArrow(intersect, "a long, b long"), "similar_pairs")


def join_close(root: np.ndarray, key: np.ndarray, sizes: np.ndarray, component: np.ndarray, maps: Bitmaps, least: int,
               judge: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> np.ndarray:
    """Join rows of one key and different components whose bitmaps, and ``judge`` if given, let them be similar.

    ``root`` has the smallest row that each is joined with, before and after.
    Rows meet at distance 1, then 2 and so on, in order of their sizes; those
    that are joined already aren't compared.
    """
    order, step = np.lexsort((sizes, key)), 0
    here = np.arange(len(order))
    while len(here):
        step += 1
        here = here[here + step < len(order)]
        i, j = order[here], order[here + step]
        near = (key[i] == key[j]) & may_link(sizes[i], sizes[j], 0, least)
        here, i, j = here[near], i[near], j[near]
        other = (component[i] != component[j]) & (root[i] != root[j])
        i, j = i[other], j[other]
        passed = may_link(sizes[i], sizes[j], maps.apart(i, maps, j), least)
        i, j = i[passed], j[passed]
        if judge is not None and len(i):
            passed = judge(i, j)
            i, j = i[passed], j[passed]
        root = link(root, i, j)
    return root


def joined_ids(ids: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    """A pair (a, b) for each row that is joined with a smaller one."""
    rows = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(ids[root[rows]])], ["a", "b"])


def similar_in_clusters(members: DataFrame, least: int) -> DataFrame:
    """Pairs (a, b) that connect all similar documents of each cluster, from rows (cluster, doc_id, component, entries)."""

    def compare_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in row_groups(batches, "cluster"):
            ids, component = table.column("doc_id").to_numpy(), table.column("component").to_numpy()
            sets = [np.frombuffer(x.as_buffer(), np.int64) for x in table.column("entries")]
            sizes = np.array([len(x) for x in sets])
            maps = Bitmaps(bitmaps(np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])))
            _, first, which = np.unique(component, return_index=True, return_inverse=True)
            root = join_close(first[which], np.zeros(len(ids), np.int64), sizes, component, maps, least,
                              lambda i, j, sets=sets: np.array([are_similar(sets[a], sets[b], least) for a, b in zip(i, j, strict=True)]))
            yield joined_ids(ids, root)

    rows = members.select("cluster", "doc_id", "component", "entries").repartition("cluster").sortWithinPartitions("cluster")
    return stored(rows.mapInArrow(compare_sets, "a long, b long"), "similar_pairs")


def jaccard_groups(docs: DataFrame, n: int = WORDS, least: int = LEAST_PERCENT, most_frequent: int = FREQUENT) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Documents are linked when their common shingles are ``least`` percent or
    more of all that either has; component_id is the smallest doc_id that links
    reach.  Texts of fewer than n words have one shingle, the whole sequence.
    Null, empty and blank texts have none and are linked with nothing.
    Documents with equal sets are compared once for all.  Rows with a null
    doc_id are counted but linked with nothing.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            values, first = shingle_sets(piece.column("text"), n)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(values.view(np.uint64) + np.uint64(salt)), dtype=np.uint64)]) for salt in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").cast(pa.int64()), pa.array(np.diff(first)), *[pa.array(np.diff(s[first]).view(np.int64)) for s in sums],
                 bitmaps(values, first)], ["doc_id", "size", "sum1", "sum2", "bits"])

    docs = in_small_batches(docs)
    summary = stored(docs.select("doc_id", "text").mapInArrow(summarise, "doc_id long, size long, sum1 long, sum2 long, bits binary"), "shingle_summaries")
    equal = ["size", "sum1", "sum2"]
    classes = stored(summary.where("size > 0 and doc_id is not null").groupBy(*equal).agg(
        F.min("doc_id").alias("id"), F.first("bits").alias("bits")), "shingle_classes")
    usable = docs.where("doc_id is not null")
    shared = stored(shared_first_shingles(usable, n, least, most_frequent).join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi"), "shared_shingles")
    maps = classes.select("id", "bits")

    band = F.floor(F.log(F.col("size").cast("double")) / float(np.log(100 / least)))

    def pass_bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(c).to_numpy() for c in ("size_a", "size_b"))
            rows = np.flatnonzero(may_link(a, b, 0, least))
            apart = Bitmaps(batch.column("x")).apart(rows, Bitmaps(batch.column("y")), rows)
            rows = rows[may_link(a[rows], b[rows], apart, least)]
            yield batch.select(["a", "b"]).take(pa.array(rows))

    def meet_leaders(rows: DataFrame, turn: Column) -> DataFrame:
        """Links of all members of a tile, and of all that share its shingle, with the first of them in order of turn."""
        tiles = rows.select("key", "doc_id", "size", "component", turn.alias("turn"), F.explode(F.array(band, F.lit(-1).cast("long"))).alias("band"))
        leaders = tiles.groupBy("key", "band").agg(F.min(F.struct("turn", "doc_id", "size", "component")).alias("leader"), F.count("*").alias("n")).where("n > 1")
        stars = tiles.join(leaders, ["key", "band"]).where("component <> leader.component").where(
            f"least(size, leader.size) * 100 >= {least} * greatest(size, leader.size)").select(
            F.col("leader.doc_id").alias("a"), F.col("doc_id").alias("b"), F.col("leader.size").alias("size_a"), F.col("size").alias("size_b")).distinct()
        close = stars.join(maps.toDF("a", "x"), "a").join(maps.toDF("b", "y"), "b").select("a", "b", "size_a", "size_b", "x", "y").mapInArrow(pass_bound, "a long, b long")
        return similar(stored(close, "close_pairs"), usable, n, least)

    def still_open(groups: DataFrame) -> DataFrame:
        """Whoever shares a shingle but is in another component yet. Two alone have met in the first round."""
        rows = shared.join(groups, F.col("doc_id") == F.col("node"), "left").select("key", "doc_id", "size", F.coalesce("component", "doc_id").alias("component"))
        crowded = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).where(
            "low <> high and n > 2").select("key")
        return rows.join(crowded, "key", "left_semi")

    # First round: one leader for a group of copies. It may be the odd one out, so a second round tries some others.
    links = meet_leaders(shared.withColumn("component", F.col("doc_id")), F.col("doc_id"))
    rows = still_open(connected_components(links))
    links = links.unionByName(meet_leaders(rows, F.xxhash64("doc_id", F.pmod("key", F.lit(LEADERS)))))

    # Last round: all that are in different components still.
    rows = still_open(connected_components(links))
    # Sets of similar size are in the same band or in neighbouring ones, so they meet in one of two tiles.
    rows = rows.withColumn("tile", F.explode(F.array(band, band + 1)))
    open_tiles = rows.groupBy("key", "tile").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key", "tile")
    rows = rows.join(open_tiles, ["key", "tile"], "left_semi").select("key", "doc_id", "size", "component").distinct()
    rows = rows.join(maps.toDF("doc_id", "bits"), "doc_id").select("key", "doc_id", "size", "component", "bits")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join all documents of a shingle that may be similar. A document has one row at most, however many these are."""
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        key, ids, sizes, component = (table.column(c).to_numpy() for c in ("key", "doc_id", "size", "component"))
        maps = Bitmaps(table.column("bits").combine_chunks() if table.column("bits").num_chunks != 1 else table.column("bits").chunk(0))
        yield joined_ids(ids, join_close(np.arange(len(ids)), key, sizes, component, maps, least))

    # A document is in one cluster, so its set travels once for all its shingles.
    clusters = connected_components(rows.repartition("key").mapInArrow(gather, "a long, b long"))
    clusters = clusters.unionByName(clusters.select(F.col("component").alias("node"), "component").distinct()).toDF("doc_id", "cluster")
    members = clusters.join(rows.select("doc_id", "component").distinct(), "doc_id").join(whole_sets(usable, clusters.select("doc_id"), n), "doc_id")
    groups = connected_components(links.unionByName(similar_in_clusters(members, least)))

    class_of = classes.join(groups, F.col("id") == F.col("node"), "left").select(*equal, F.coalesce("component", "id").alias("component"))
    return summary.select("doc_id", *equal).join(class_of, equal, "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
