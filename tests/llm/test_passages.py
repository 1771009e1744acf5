"""Repeated passages against brute force on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tablekit.llm import shingles
from tablekit.llm.passages import cut_repeated_passages


def expected(rows, size):
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    seen = Counter(tuple(w[k : k + size]) for _, w in texts for k in range(len(w) - size + 1))
    out = []
    for i, words in texts:
        gone = {k + j for k in range(len(words) - size + 1) if seen[tuple(words[k : k + size])] > 1 for j in range(size)}
        out.append((i, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    return Counter(out)


def documents(spark, rows):
    """Rows with more columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, t, 7, "extra") for i, t in rows], "doc_id long, text string, first long, anchor string")


@pytest.mark.parametrize("size", [12, 5, 1])
def test_repeated_passages(spark, size):
    # Made up for the test: texts from a few words, with passages that others share or repeat.
    draw = random.Random(7)
    shared = [" ".join(f"s{p}-{draw.randint(0, 40)}" for _ in range(draw.randint(8, 40))) for p in range(6)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (None, shared[0]), (None, None), (4, "x " * 40), (5, "Y\ty " * 9)]
    for i in range(60):
        parts = [" ".join(draw.choice("abcdefgh") for _ in range(draw.randint(0, 12))), draw.choice(shared)]
        parts += [f"own{i}-{k}" for k in range(5)] + [draw.choice(shared)[5:]]
        rows.append((10 + i, "  ".join(parts)))
    rows += [rows[20], rows[21], (rows[22][0], "another text of the same id " + shared[1])]
    rows.append((99, " ".join(f"long{k % 7001}" for k in range(20000))))
    found = cut_repeated_passages(documents(spark, rows), size)
    assert found.columns == ["doc_id", "text", "n_words", "n_removed"]
    assert Counter(map(tuple, found.collect())) == expected(rows, size)


def test_no_documents(spark):
    assert cut_repeated_passages(documents(spark, [])).collect() == []


def test_long_texts_are_hashed_in_steps(monkeypatch):
    text = " ".join(f"é{k}" for k in range(500)) + " " + "z" * 300
    whole = shingles.text_words(text)
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 64)
    assert np.array_equal(shingles.text_words(text), whole)
    assert len(whole) == 501
