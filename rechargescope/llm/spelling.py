"""Spelling variants: words that differ by one letter, and the common form of each.

Words are arranged in a trie by how often they hold the letters of each letter
group, one group per level.  A word that is one letter apart has at most one
letter too many in one group and one too few in another, so a search goes down
the trie with a surplus and a deficit of one to spend.  The first levels of the
trie deal the words over tasks, and each task searches the rest of it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargescope.llm.shared import stored
from rechargescope.llm.textarrays import slices

#: Letter groups, a level of the trie each; all other letters form a last one. Frequent letters stand alone.
GROUPS = ["e", "n", "t", "i", "a", "r", "s", "o", "hw", "du", "lv", "cy", "mgk", "pbf"]
#: Levels that deal words over tasks, at a byte each.
DEALT = 6
#: Words of one branch that a task holds at most; a larger branch is cut into tiles.
TILE_WORDS = 50_000
#: Words that a twig of the trie holds before it branches.
TWIG_WORDS = 16
#: Distinct words that a task counts before it passes their counts on.
COUNTED_WORDS = 500_000
#: Larger letter counts are taken as this one, which leaves room for a surplus in a byte.
MOST_LETTERS = 254


def runs_of_letters(least_length: int) -> re.Pattern:
    """Matches whole runs of at least so many letters: A to Z in either case and U+00C0 to U+00FF."""
    return re.compile(f"[A-Za-zÀ-ÿ]{{{least_length},}}+")


def lower(text: str) -> str:
    """The text with A-Z in lower case and all else as it is."""
    return text.encode().lower().decode()


def words_of(text: str, word: re.Pattern) -> Iterable[str]:
    """All matches; those of a long text one by one, so that they are never all held."""
    return word.findall(text) if len(text) < 1 << 20 else (found[0] for found in word.finditer(text))


def word_counts(docs: DataFrame, least_length: int = 1) -> DataFrame:
    """word and n over the whole texts, with A-Z lower-cased. Null texts have no words."""
    word = runs_of_letters(least_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for piece in slices(batches, "text"):
            for text in piece.column("text").to_pylist():
                total.update(words_of(lower(text or ""), word))
            if len(total) > COUNTED_WORDS:
                yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])
                total.clear()
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

    found = docs.select("text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts() -> Column:
    """A byte for each letter group with the number of a word's letters in it, and one for all others."""
    others = F.length(F.translate("word", "".join(GROUPS), ""))
    counts = [*(F.length("word") - F.length(F.translate("word", letters, "")) for letters in GROUPS), others]
    return F.unhex(F.concat(*[F.lpad(F.hex(F.least(c, F.lit(MOST_LETTERS))), 2, "0") for c in counts]))


def visits(words: DataFrame) -> DataFrame:
    """The branches of the trie's first levels that hold a word (``spent`` 0) or may hold near ones.

    ``spent`` is 1 after a surplus and 2 after a deficit too.  A deficit never
    comes first: of two near words only the one whose first difference is a
    surplus seeks the other, so each pair meets once.
    """
    place = [1 << 8 * (DEALT - 1 - level) for level in range(DEALT)]
    steps = [(0, 1 << 62, 0)] + [(p, 1 << 62, 1) for p in place] + [(p - q, q, 2) for i, p in enumerate(place) for q in place[i + 1 :]]
    step = F.array(*[F.struct(F.lit(move).cast("long").alias("move"), F.lit(taken).cast("long").alias("taken"), F.lit(spent).alias("spent")) for move, taken, spent in steps])
    own = F.conv(F.hex(F.substring("counts", 1, DEALT)), 16, 10).cast("long")
    rows = words.withColumn("own", own).withColumn("step", F.explode(step))
    # A letter can only be missing where the word has one.
    has_letter = (F.col("step.taken") == 1 << 62) | (F.expr("own div step.taken") % 256 > 0)
    return rows.where(has_letter).select("word", "counts", (F.col("own") + F.col("step.move")).alias("branch"), "step.spent")


def one_letter_apart(a: str, b: str) -> bool:
    """Whether the words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    for i, letter in enumerate(a):
        if letter != b[i]:
            return a[i:] == b[i + 1 :] or (len(a) == len(b) and a[i + 1 :] == b[i + 1 :])
    return len(b) == len(a) + 1


def verified(counts: bytes, word: str, near: list[tuple[bytes, str]]) -> list[str]:
    """Those of the words found that are one letter apart and come later, by letter counts first.

    One letter changes only one half of a word, which rules out most.
    """
    half = (len(word) - 1) // 2
    head, tail, own = word[:half], word[len(word) - half :], (counts, word)
    return [other[1] for other in near
            if (other[1].startswith(head) or other[1].endswith(tail)) and own < other and one_letter_apart(word, other[1])]


def plant(trie: dict, counts: bytes, word: str) -> None:
    """Add a word to a trie of dicts by level. A branch stays a list until it has more than ``TWIG_WORDS`` words."""
    level = DEALT
    while level + 1 < len(counts):
        below = trie.setdefault(counts[level], [])
        if isinstance(below, list):
            if len(below) < TWIG_WORDS:
                break
            trie[counts[level]], moved = {}, below
            for other in moved:
                trie[counts[level]].setdefault(other[0][level + 1], []).append(other)
        trie, level = trie[counts[level]], level + 1
    trie.setdefault(counts[level], []).append((counts, word))


def search(trie: dict | list, counts: bytes, spent: int, level: int, found: list[tuple[bytes, str]]) -> None:
    """Collect the twigs whose letter counts so far differ by no more than what is left to spend, depth first."""
    if isinstance(trie, list):
        found += trie
        return
    for step in ((0, 1), (0, -1), (0,))[spent]:
        below = trie.get(counts[level] + step)
        if below is not None:
            search(below, counts, spent + abs(step), level + 1, found)


def near_pairs(words: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """Pairs (a, b) of words that are one letter apart, each pair once. The words are distinct."""
    rows = stored(visits(words.select("word", letter_counts().alias("counts"))), "trie_visits")
    homes = rows.where("spent = 0")
    tiles = homes.groupBy("branch").agg(F.ceil(F.count("*") / tile_words).alias("tiles"))
    # The words of a branch are dealt over its tiles, and whoever seeks there goes through all of them.
    planted = homes.join(tiles, "branch").select("branch", F.pmod(F.xxhash64("word"), "tiles").alias("tile"), F.lit(-1).alias("spent"), "word", "counts")
    seeking = rows.join(tiles, "branch").select("branch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("tile"), "spent", "word", "counts")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, trie = None, {}
        for batch in batches:
            found = []
            for branch, tile, spent, word, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (branch, tile) != here:
                    here, trie = (branch, tile), {}
                if spent < 0:
                    plant(trie, counts, word)
                    continue
                near: list[tuple[bytes, str]] = []
                search(trie, counts, spent, DEALT, near)
                found += [(word, other) for other in verified(counts, word, near)]
            yield pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in found], pa.string()) for i in (0, 1)], ["a", "b"])

    together = planted.unionByName(seeking).repartition("branch", "tile").sortWithinPartitions("branch", "tile", "spent")
    return together.mapInArrow(meet, "a string, b string")


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5, tile_words: int = TILE_WORDS) -> DataFrame:
    """One row per word of the texts: word, n, n_near, form, form_n and root.

    Words are runs of letters (A to Z and U+00C0 to U+00FF) of at least
    ``least_length`` letters that occur ``least_count`` times or more over all
    texts.  ``n_near`` counts the words that are one letter apart.  The most
    frequent of them (of equal ones the first in code-point order) is the
    word's ``form`` if it is at least ``times`` as frequent, which must be more
    than once; ``root`` follows the forms to the last.  Null and empty texts
    have no words, repeated rows count again, and only the text column is read.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than the word itself")
    words = stored(word_counts(docs, least_length).where(F.col("n") >= least_count), "words")
    pairs = stored(near_pairs(words, tile_words), "near_words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    best = F.min(F.struct((-F.col("n")).alias("less"), F.col("word").alias("form"))).alias("best")
    near = both.join(words, F.col("b") == F.col("word")).groupBy("a").agg(F.count("*").alias("n_near"), best)
    has_form = -F.col("best.less") >= times * F.col("n")
    forms = stored(words.join(near, F.col("word") == F.col("a"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.form")).alias("form"),
        F.when(has_form, -F.col("best.less")).alias("form_n")), "word_forms")

    # Each round doubles the steps that a root is ahead. Forms grow more frequent at each step, so a few rounds reach the last.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word_roots")
        if not roots.where("moved").limit(1).count():
            break
        roots = roots.drop("moved")
    return forms.join(roots.drop("moved"), "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
