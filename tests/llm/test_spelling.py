"""Spelling variants against brute force on small made-up words."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tablekit.llm.spelling import document_words, pick_pivots, spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(words, min_length, min_count, times):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= min_length and c >= min_count}
    near = {w: [] for w in n}
    for a, b in combinations(n, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        if best and n[best] >= times * n[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def table(spark, words):
    """One row per occurrence, with two more columns whose names the operator uses itself."""
    return spark.createDataFrame([(w, 7, "extra") for w in words], "word string, n long, key string")


@pytest.mark.parametrize(("min_length", "min_count", "times"), [(7, 2, 10), (4, 1, 2)])
def test_variants(spark, min_length, min_count, times):
    # Made up for the test: few letters, so that bigrams repeat and most words have near ones.
    draw = random.Random(4)
    words = ["".join(draw.choices("abñ\U0001f600", k=draw.randint(3, 9))) for _ in range(250)]
    words += ["aaaaaaa"] * 3 + ["aaaaaaaa"] * 40 + ["baaaaaaa"] * 900 + ["x" * 5000] * 3 + ["x" * 5001] * 30
    words += [None, None, "", ""]
    for w in words[:40]:
        words += [w] * draw.choice([1, 5, 60])
    found = spelling_variants(table(spark, words), min_length=min_length, min_count=min_count, times=times).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == expected(words, min_length, min_count, times)


def test_no_words(spark):
    assert spelling_variants(table(spark, [])).collect() == []


def test_pivots_are_the_cheapest_disjoint_pair():
    draw = random.Random(1)
    for _ in range(200):
        places = sorted(draw.sample(range(9), draw.randint(3, 6)))
        costs = [draw.randint(1, 9) for _ in places]
        best = min(costs[i] + costs[j] for i, j in combinations(range(len(places)), 2) if places[j] - places[i] > 1)
        i, j = pick_pivots(places, costs)
        assert places[j] - places[i] > 1
        assert costs[i] + costs[j] == best


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Ab-CD éÉx9yz\nab"), (2, None), (None, "Q")], "doc_id long, text string")
    found = sorted(((r.doc_id or 0), r.word) for r in document_words(docs).collect())
    assert found == [(0, "q"), (1, "ab"), (1, "ab"), (1, "cd"), (1, "yz"), (1, "éÉx")]
