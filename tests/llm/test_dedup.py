"""Exact copies, repeated lines and similar documents against brute force on small made-up rows."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pytest

from tablekit.llm import exact_dedup, line_dedup, ngram_join
from tablekit.llm.components import connected_components
from tablekit.session import shared_dir

SCHEMA = "doc_id long, text string, entry string, key long"
SPACE = re.compile(r"[\x20\x09-\x0D]+")
SPACES = " \t\n\x0b\x0c\r"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LONG = " ".join(f"word{i}" for i in range(3000))

# Made up for the test: copies but for white space, ties, blanks, a null, a long text and a row twice.
ROWS = [
    (1, "a b c d"), (2, "a  b\tc d "), (3, "abcd"), (4, ""), (5, None), (6, " \n"), (7, "É é"), (8, "é É"),
    (9, LONG), (10, LONG.upper()), (11, LONG + " more"), (12, "a b c d"), (12, "a b c d"), (13, "x\ny\nX \nz"),
    (14, "x\nq"), (15, "\tx"), (16, "y\n\nx"), (17, "one two three four five six seven eight nine ten"),
    (18, "one two three four five six seven eight nine ten eleven"), (19, "\U0001f600 x"), (20, "tail\n"),
]


def documents(spark, rows=ROWS):
    """Rows with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "extra", 7) for i, t in rows], SCHEMA)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("bits", [64, 2])
def test_exact_copies(spark, bits):
    """With two hash bits nearly all texts collide, and the chains must keep them apart."""
    groups = defaultdict(list)
    for i, text in ROWS:
        groups[SPACE.sub("", text or "")].append((-len(text or ""), i))
    expected = Counter(
        (i, min(g)[1], len(g), i == min(g)[1], sha(key)) for key, g in groups.items() for _, i in g)
    found = exact_dedup.find_copies(documents(spark), capacity=2, hash_bits=bits).collect()
    assert Counter(map(tuple, found)) == expected


def test_exact_copies_of_nothing_and_without_ids(spark):
    assert exact_dedup.find_copies(documents(spark, [])).collect() == []
    found = exact_dedup.find_copies(documents(spark, [(None, "a"), (3, "a"), (None, "b")])).collect()
    assert sorted((r.doc_id is None, r.keep_id, r.kept) for r in found if r.group_size == 2) == [
        (False, 3, True), (True, 3, False)]
    assert [r.kept for r in found if r.group_size == 1] == [True]


def test_overfull_buckets_split():
    counts = {0b000: 5, 0b001: 5, 0b100: 1, 0b111: 1}
    assert exact_dedup.split_buckets(counts, 3, 5) == [(1, 1), (2, 1), (3, 0), (3, 1)]
    assert exact_dedup.split_buckets({}, 2, 5) == [(0, 0)]


def kept_lines(rows, min_docs, keep_first=False):
    def key(line):
        return line.strip(SPACES).translate(FOLD)

    holders = defaultdict(set)
    for i, text in set(rows):
        for line in (text or "").split("\n"):
            holders[key(line)].add((i, text))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [
            line for line in lines
            if not key(line) or len(holders[key(line)]) < min_docs
            or keep_first and i == min(d for d, _ in holders[key(line)])
        ]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return Counter(out)


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_lines(spark, keep_first):
    found = line_dedup.drop_repeated_lines(documents(spark), min_docs=3, keep_first=keep_first)
    assert found.columns == ["doc_id", "text", "entry", "key", "n_lines", "n_dropped"]
    rows = found.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert Counter(map(tuple, rows)) == kept_lines(ROWS, 3, keep_first)


def test_repeated_lines_of_an_empty_table(spark):
    assert line_dedup.drop_repeated_lines(documents(spark, [])).collect() == []


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def similar_groups(rows, size, percent):
    sets = {i: shingles(text, size) for i, text in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * len(x & y) >= percent * len(x | y):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (2, 50)])
def test_similar_documents(spark, size, percent):
    # Made up for the test: chains in which each text differs from the next in a few words.
    words = [f"w{i}" for i in range(60)]
    rows = ROWS[:]
    for n in range(40):
        words[(n * 7) % 60] = f"new{n}"
        rows.append((100 + n, " ".join(words)))
    found = ngram_join.near_duplicate_groups(documents(spark, rows), size, percent).collect()
    assert set(map(tuple, found)) == similar_groups(rows, size, percent)
    assert len(found) == len(rows)


def test_similar_documents_of_an_empty_table_and_without_ids(spark):
    assert ngram_join.near_duplicate_groups(documents(spark, [])).collect() == []
    found = ngram_join.near_duplicate_groups(documents(spark, [(None, "a b"), (4, "A b"), (None, "c")])).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == Counter([(None, 4), (4, 4), (None, None)])


def test_similar_documents_keep_no_texts_or_shingles_on_disk(spark):
    folder = Path(shared_dir(spark).removeprefix("file:"), "tablekit/corpus")
    before = set(folder.glob("*"))
    found = ngram_join.near_duplicate_groups(documents(spark, ROWS))
    left = {path.name.rsplit("-", 1)[0] for path in set(folder.glob("*")) - before}
    assert left <= {"classes", "set-names", "links", "edges"}
    assert found.count() == len(ROWS)


def test_connected_components(spark):
    # A long chain, a star and a pair.
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 130)] + [(7, 3), (3, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 10 for i in range(10, 61)}, **{i: 100 for i in range(100, 130)}, 3: 3, 7: 3}
