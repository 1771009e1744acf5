"""Groups spelling variants of words around their usual forms.

Two words are near if one inserted, deleted or replaced code point turns one into the other. Such
an edit spoils at most two neighbouring bigrams. So of two disjoint bigrams, the pivots of a word,
at least one stays whole in every near word, and moves by one place at most (Deng, Li and Feng,
"A pivotal prefix based filtering algorithm for string similarity search", 2014). In the order
from rare to frequent bigrams, it is also among the first few of one of the two words. Words
therefore meet only where a pivot of one equals a bigram in the other's prefix, at the place and
length that a single edit allows and with the same letters away from the edit. Each pair is then
verified.
"""

from __future__ import annotations

import heapq
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.text import ascii_lower, stage

#: Runs of Latin letters, with the accented ones of Western European languages.
LETTERS = r"[A-Za-zÀ-ÿ]"
GRAM = 2
PIVOTS = 2
#: Bigrams that an edit can spoil, and one more.
PREFIX = GRAM + 1
#: Bigram frequencies are counted in this many hash buckets, so the table of counts has a fixed size.
FREQUENCY_BUCKETS = 1 << 16
#: Where a pivot at place p of a word with n letters can be in a near word: change of n, change of p.
SHIFTS = [(0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1)]


def document_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_length: int = 1) -> DataFrame:
    """``doc_id`` and ``word`` for every maximal run of at least ``min_length`` letters, A to Z in lower case."""
    runs = F.regexp_extract_all(ascii_lower(F.col(text)), F.lit(f"({LETTERS}{{{min_length},}})"), 1)
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("word"))


def _bucket(gram: str) -> int:
    return zlib.crc32(gram.encode("utf-8", "surrogatepass")) % FREQUENCY_BUCKETS


def pick_pivots(places: Sequence[int], costs: Sequence[int]) -> tuple[int, ...]:
    """Indexes of the disjoint bigrams with the least total cost; ``places`` rise.

    Row k of the table holds the cheapest choice of k bigrams among the first i, for every i.
    """
    table = [(0, ())] * (len(places) + 1)
    for _ in range(PIVOTS):
        row = [(float("inf"), ())]
        for i, (place, cost) in enumerate(zip(places, costs, strict=True)):
            before, chosen = table[bisect_right(places, place - GRAM)]
            row.append(min(row[-1], (before + cost, (*chosen, i))))
        table = row
    return table[-1][1]


def signature(word: str, frequency: np.ndarray) -> list[tuple[str, int, bool]]:
    """The bigrams in the prefix of ``word`` with their places and whether they are pivots.

    The prefix holds the rarest bigrams, of equal ones the first. An edit can put two more of the
    last of them in front of one that it leaves whole, so the next two of the same kind belong to it.
    """
    grams = [word[i : i + GRAM] for i in range(len(word) - GRAM + 1)]
    order = heapq.nsmallest(PREFIX + GRAM, ((int(frequency[_bucket(gram)]), gram, i) for i, gram in enumerate(grams)))
    prefix = sorted(order[:PREFIX], key=lambda ranked: ranked[2])
    places = [place for _, _, place in prefix]
    pivots = pick_pivots(places, [cost for cost, _, _ in prefix])
    spare = [(gram, place, False) for _, gram, place in order[PREFIX:] if gram == order[PREFIX - 1][1]]
    return [(gram, place, i in pivots) for i, (_, gram, place) in enumerate(prefix)] + spare


def _met(grams: DataFrame, changes: list[tuple[int, int, int]], name: str) -> DataFrame:
    """Every word as ``name`` under the hashes by which it meets the words that an edit can lead to.

    Each change says how many letters the longer of the two words has more than this one, and how
    length and place of the bigram differ there. An edit falls into the first third, the middle or
    the last third and leaves the letters on the other side, or on both sides, as they are. These are
    part of the key, since common bigrams alone let too many words meet.
    """
    ways = F.explode(F.array(*[
        F.struct(F.lit(spare).alias("spare"), F.lit(longer).alias("longer"), F.lit(later).alias("later"))
        for spare, longer, later in changes]))
    length = F.char_length("word")
    size = length + F.col("way.spare") - 1
    third = F.floor(size / 3).cast("int")
    rows = grams.select("word", "n", "gram", "place", ways.alias("way")).select(
        "word", "n", third.alias("third"), (size - third).alias("rest"),
        F.xxhash64("gram", length + F.col("way.longer"), F.col("place") + F.col("way.later")).alias("at"))
    ends = F.concat(F.left("word", "third"), F.right("word", "third"))
    keys = F.array(F.xxhash64("at", F.left("word", "rest"), F.lit(0)), F.xxhash64("at", F.right("word", "rest"), F.lit(1)),
                   F.xxhash64("at", ends, F.lit(2)))
    return rows.select(F.col("word").alias(name), F.col("n").alias(f"{name}_n"), F.explode(keys).alias("key"))


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all near words of ``vocabulary`` (``word``, ``n``), both ways."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(FREQUENCY_BUCKETS, np.int64)
        for batch in batches:
            for word in batch["word"]:
                for i in range(len(word) - GRAM + 1):
                    total[_bucket(word[i : i + GRAM])] += 1
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": filled, "n": total[filled]})

    counted = vocabulary.select("word").mapInPandas(count, "bucket int, n long")
    summed = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(FREQUENCY_BUCKETS, np.int64)
    frequency[summed["bucket"]] = summed["n"]

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                [(word, n, *gram) for word, n in zip(batch["word"], batch["n"], strict=True)
                 for gram in signature(word, frequency)],
                columns=["word", "n", "gram", "place", "pivot"])

    grams = stage(vocabulary.select("word", "n").mapInPandas(
        describe, "word string, n long, gram string, place int, pivot boolean"), "word-bigrams")
    pivots = _met(grams.where("pivot"), [(max(longer, 0), longer, later) for longer, later in SHIFTS], "a")
    others = _met(grams, [(0, 0, 0), (1, 0, 0)], "b")
    pairs = pivots.join(others, "key").where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    both = F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; ``forms`` has ``word`` and ``form``.

    Every round doubles the steps taken. Each form is several times as frequent as the word before
    it, so chains are short and have no loops.
    """
    links = stage(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = links.join(onward, "root", "left")
        if joined.where("next is not null").isEmpty():
            return links
        links = stage(joined.select("word", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(words: DataFrame, word: str = "word", min_length: int = 7, min_count: int = 2,
                      times: int = 10) -> DataFrame:
    """One row for every distinct word with its usual form, from one row per occurrence.

    Words with fewer than ``min_length`` code points or ``min_count`` occurrences are left out, and so
    are nulls. ``form`` is the most frequent near word (of equally frequent ones the first in code-point
    order) if it occurs at least ``times`` times as often as the word; otherwise it is null. ``root``
    is the last form reached from the word, which is the word itself if it has no form. ``n``,
    ``n_near`` and ``form_n`` count the word's occurrences, its near words and its form's occurrences.
    """
    if min_length < GRAM * PIVOTS:
        raise ValueError(f"words need at least {GRAM * PIVOTS} letters to hold {PIVOTS} disjoint bigrams")
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as the word")
    counted = words.groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    # A fixed number of partitions: this table is small in bytes, but each word takes some work.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    vocabulary = stage(counted.where(
        (F.char_length("word") >= min_length) & (F.col("n") >= min_count)).repartition(tasks, "word"), "vocabulary")
    best = near_pairs(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    known = vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.col1") >= times * F.col("n"), F.col("best")).alias("best"))
    known = stage(known.select(
        "word", "n", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n")), "near-words")
    roots = last_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
