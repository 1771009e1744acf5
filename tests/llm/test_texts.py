"""Benchmark passages, chat records, packing, shards, licences and the two classifiers on small rows."""

import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablekit.llm import chat, decontaminate, language, licenses, packing, sharding, toxicity

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def documents(spark, rows):
    """Rows with more columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(i, t, "s", "en", 0.5, "id") for i, t in rows],
        "doc_id long, text string, source string, lang string, score double, items string")


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


# --- benchmark passages

PASSAGE = " ".join(f"Item{i}" for i in range(14))
BENCHMARK = [(1, PASSAGE), (2, "only three words"), (3, None), (4, "?!"), (5, PASSAGE), (20, "École Nº5 ouverte")]
TEXTS = [
    (1, f"before {PASSAGE.lower()}, after"), (2, "Only THREE-words; only three words"), (3, None), (4, ""),
    (5, " ".join(PASSAGE.split()[:10])), (6, " ".join(PASSAGE.split()[:9])), (7, "école nº5 ouverte"),
    (8, "École nº5 OUVERTE!"), (9, f"{PASSAGE} x {PASSAGE}"), (10, "clean " * 5000), (9, f"{PASSAGE} x {PASSAGE}"),
]


def hits(text, width=10):
    words = WORD.findall((text or "").translate(FOLD))
    hit, items = set(), set()
    for item, body in BENCHMARK:
        target = WORD.findall((body or "").translate(FOLD))
        n = min(width, len(target))
        windows = {tuple(target[i : i + n]) for i in range(len(target) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                items.add(str(item))
    return len(words), sorted(hit), sorted(items)


def test_benchmark_passages(spark):
    docs, items = documents(spark, TEXTS), spark.createDataFrame(BENCHMARK, "item_id long, text string")
    found = decontaminate.mark_contamination(docs, items).collect()
    got = Counter((r.doc_id, r.n_words, tuple(r.hit_words), tuple(r.hit_items), r.contaminated) for r in found)
    expected = Counter()
    for i, text in TEXTS:
        n, hit, names = hits(text)
        expected[(i, n, tuple(hit), tuple(names), bool(hit))] += 1
    assert got == expected

    clean = [i for i, t in TEXTS if not hits(t)[1]]
    left = decontaminate.drop_contaminated(docs, items)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(clean)

    cut = {r.doc_id: r.text for r in decontaminate.cut_passages(docs, items).collect()}
    assert cut[1] == "before, after" and cut[9] == " x" and cut[6] == dict(TEXTS)[6] and cut[3] is None


def test_no_benchmark_and_no_documents(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert not any(r.contaminated for r in decontaminate.mark_contamination(documents(spark, TEXTS), items).collect())
    some = spark.createDataFrame(BENCHMARK, "item_id long, text string")
    assert decontaminate.mark_contamination(documents(spark, []), some).collect() == []


# --- chat records: all of these are made up for the test

RECORDS = [
    ('{"prompt": "p <|im_end|>", "response": "r"}', "prompt", [("user", "p <|im_end|>"), ("assistant", "r")]),
    ('{"system": "s", "prompt": "p", "response": ""}', "prompt", [("system", "s"), ("user", "p"), ("assistant", "")]),
    ('{"instruction": "i", "input": "x", "output": "o"}', "instruction", [("user", "i\n\nx"), ("assistant", "o")]),
    ('{"output": "o", "instruction": "i"}', "instruction", [("user", "i"), ("assistant", "o")]),
    ('{"messages": [{"role": "assistant", "content": "<\\\\|<|<\\\\\\\\| \\n"}, {"role": null, "content": null}]}',
     "messages", [("assistant", "<\\|<|<\\\\| \n"), ("", "")]),
    ('{"messages": [{"role": "a b\\n<|", "content": "|>"}]}', "messages", [("a b\n<|", "|>")]),
    ('{"conversations": [{"from": "human", "value": "h"}, {"from": "gpt", "value": "g"}]}',
     "conversations", [("user", "h"), ("assistant", "g")]),
    ('{"id": 7, "conversations": [{"from": "human", "value": "h", "at": {"x": [1]}}], "tags": ["t"]}',
     "conversations", [("user", "h")]),
    ('{"messages": []}', "messages", []), ('{"messages": "no list"}', None, None),
    ('{"unknown": 1}', None, None), ("not json", None, None), (None, None, None),
]


def test_chat_layouts_round_trip(spark):
    rows = spark.createDataFrame([(i, r[0], "x") for i, r in enumerate(RECORDS)], "conv_id long, record string, loss string")
    formatted = chat.format_turns(chat.canonical_turns(rows))
    found = formatted.select(
        "conv_id", "layout", "formatted", chat.read_turns("formatted").alias("back"),
        chat.masked_text("formatted", "loss_spans").alias("masked")).orderBy("conv_id").collect()
    for row, (_, layout, turns) in zip(found, RECORDS, strict=True):
        assert row.layout == layout
        assert (row.back and [tuple(t) for t in row.back]) == turns
        if turns:
            assert row.masked == "".join(t for r, t in turns if r == "assistant")
            assert row.formatted.count("<|") == 2 * len(turns)
    assert chat.format_conversations(rows).count() == len(RECORDS)
    assert chat.format_conversations(rows.limit(0)).collect() == []


def test_very_long_turns_are_formatted(spark):
    size = 140_000_000
    record = F.concat(F.lit('{"prompt": "p", "response": "'), F.repeat(F.lit("x"), F.col("id").cast("int") + size), F.lit('"}'))
    made = spark.range(1).select(F.col("id").alias("conv_id"), record.alias("record"))
    row = chat.canonical_turns(made).select("layout", F.length(F.col("turns")[1]["text"]).alias("n")).first()
    assert (row.layout, row.n) == ("prompt", size)


# --- packing

def test_packing_takes_the_tightest_sequence_without_conflict():
    # 60 leaves 40 and 70 leaves 30; 30 fits both, but its copy lies in the tighter one.
    assert packing.pack([70, 60, 30], [1, 2, 1], ["a", "b", "c"], 100) == [0, 1, 1]
    assert packing.pack([70, 60, 30], [1, 2, 3], ["a", "b", "c"], 100) == [0, 1, 0]
    # The tighter sequence has enough of the source; without other room the limit ends.
    assert packing.pack([70, 60, 30], [1, 2, 3], ["a", "b", "a"], 100) == [0, 1, 1]
    assert packing.pack([70, 30], [1, 2], ["a", "a"], 100) == [0, 0]
    assert packing.pack([10] * 5, [1, 2, 3, 4, 5], ["a"] * 5, 100) == [0] * 5
    assert packing.pack([10] * 3, [1, 1, 1], ["a"] * 3, 100) == [0, 1, 2]
    assert packing.pack([], [], [], 100) == []


def packed_by_scan(lengths, clusters, sources, capacity, share):
    """The same rule by looking at every sequence for every piece."""
    sequences, out = [], {}
    def room(s): return capacity - sum(lengths[i] for i in s)
    def copies(s, i): return any(clusters[j] == clusters[i] for j in s)
    def enough(s, i): return sum(lengths[j] for j in s if sources[j] == sources[i]) >= share * capacity
    pieces = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    for limited in (True, False):
        waiting = []
        for i in pieces:
            fits = [n for n, s in enumerate(sequences) if room(s) >= lengths[i] and not copies(s, i)]
            free = [n for n in fits if not (limited and enough(sequences[n], i))]
            if fits and not free:
                waiting.append(i)
                continue
            if not free:
                sequences.append([])
                free = [len(sequences) - 1]
            out[i] = min(free, key=lambda n: (room(sequences[n]), n))
            sequences[out[i]].append(i)
        pieces = waiting
    return [out[i] for i in range(len(lengths))]


@pytest.mark.parametrize("seed", range(20))
def test_packing_equals_a_full_scan(seed):
    rng = np.random.default_rng(seed)
    n, capacity = int(rng.integers(1, 150)), int(rng.integers(1, 130))
    lengths = rng.integers(1, capacity + 1, n).tolist()
    clusters, sources = rng.integers(0, 60, n).tolist(), rng.integers(0, 1 + seed % 5, n).tolist()
    assert packing.pack(lengths, clusters, sources, capacity, 0.4) == packed_by_scan(lengths, clusters, sources, capacity, 0.4)


def test_many_short_texts_of_one_source_fill_their_sequences():
    numbers = packing.pack([100] * 80_000, range(80_000), ["a"] * 80_000, 8192)
    assert 80_000 * 100 / (8192 * (max(numbers) + 1)) > 0.95


def test_packed_documents_keep_their_text(spark):
    rows = [(i, f"text {i} " * (i % 40 + 1)) for i in range(300)] + [(900, "x" * 5000), (901, ""), (902, None)]
    rows += [(1000 + i, "the same copy") for i in range(50)] + [(1000, "the same copy")]
    out = packing.pack_documents(documents(spark, rows), capacity=500).toPandas()
    assert out.groupby("sequence_id")["length"].sum().max() <= 500
    back = out.sort_values("piece").groupby("doc_id")["text"].sum()
    assert all(back[i] == text for i, text in rows if text and i != 1000)
    copies = out[out.text == "the same copy"]
    assert len(copies) == 51 and copies.sequence_id.is_unique
    ends = out.sort_values(["sequence_id", "position"])
    assert (ends.groupby("sequence_id").length.cumsum() - ends.length == ends.start).all()
    assert packing.pack_documents(documents(spark, [])).collect() == []


# --- shards

def test_hilbert_neighbours_touch():
    points = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    curve = sharding.hilbert_index(list(points.T), 3)
    assert sorted(curve) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(curve)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("n", [0, 5, 100])
def test_shards(spark, n):
    rows = [(i, f"text é {i % 30}") for i in range(n)] + [(None, None), (3, "text é 3")] * bool(n)
    out = sharding.shard_documents(documents(spark, rows)).toPandas()
    assert len(out) == len(rows)
    if n:
        sizes = out.groupby("shard").slot.agg(["count", "max"]).reindex(range(24), fill_value=0)
        assert sizes["count"].max() - sizes["count"].min() <= 1
        assert out.groupby("shard").slot.apply(lambda s: sorted(s) == list(range(len(s)))).all()
        assert Counter(zip(out["size"], out.text_crc32)) == Counter(
            (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for _, t in rows)


def test_shards_are_written_in_order(spark, tmp_path):
    docs = documents(spark, [(i, f"t{i}") for i in range(60)])
    sharding.write_shards(docs, sharding.shard_documents(docs, shards=4), str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 4


# --- licences

def test_licences_come_from_the_file_or_the_nearest_folder(spark):
    rows = [
        ("LICENSE", "Released under the MIT License."), ("a/x.py", "code"),
        ("a/b/COPYING.txt", "\n".join(licenses.TEMPLATES["GPL-3.0"][1].split(", "))), ("a/b/c/y.py", "code\nmore"),
        ("a/b/z.py", "intro\nLicensed under CC BY-NC 4.0.\nrest"), ("ab/w.py", None), (None, "loose"),
        ("a/b/NOTICE", "Licensed under CC BY 4.0."),
    ]
    out = licenses.scan_licenses(spark.createDataFrame([(*r, 1) for r in rows], "path string, text string, folder int"))
    found = {r.path: (r.stated, r.license, r.license_folder) for r in out.collect()}
    assert found == {
        "LICENSE": ("MIT", "MIT", None), "a/x.py": (None, "MIT", ""), "a/b/COPYING.txt": ("GPL-3.0", "GPL-3.0", None),
        "a/b/c/y.py": (None, "GPL-3.0", "a/b"), "a/b/z.py": ("CC-BY-NC-4.0", "CC-BY-NC-4.0", None),
        "ab/w.py": (None, "MIT", ""), None: (None, "MIT", ""), "a/b/NOTICE": ("CC-BY-4.0", "CC-BY-4.0", None),
    }
    assert licenses.scan_licenses(spark.createDataFrame([], "path string, text string")).collect() == []


# Made up for the test: files that state a licence next to other text, and one under a licence without a template.
CODE = "import os\nfor name in os.listdir(folder):\n    print(name, size(name), owner(name), sep=tab)\n" * 3
MIT_FILE = (
    "MIT License\n\nCopyright (c) 2020 Some Body\n\n" + licenses.TEMPLATES["MIT"][1].replace("person ", "person\n")
    + ", including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or "
    "sell\ncopies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the "
    "following conditions:\n\nThe above copyright notice shall be included in all copies.")


def commented(notice):
    words = notice.split()
    return "".join(f"# {' '.join(words[i : i + 9])}\n" for i in range(0, len(words), 9)) + CODE


@pytest.mark.parametrize("common", [0, 5000])
@pytest.mark.parametrize(("text", "license"), [
    *[(commented(licenses.TEMPLATES[name][1]), name) for name in ("MIT", "BSD-3-Clause", "GPL-3.0", "Apache-2.0")],
    (f"This page was written by hand and is long. {licenses.TEMPLATES['MIT'][0]} Some more words follow on the line.", "MIT"),
    (MIT_FILE, "MIT"),
    ("/* SPDX-License-Identifier: GPL-2.0-only */ " + CODE, None), (CODE, None), ("", None),
])
def test_words_around_a_notice_do_not_hide_it(text, license, common):
    """Also where many texts hold the words of the templates."""
    words = {w for group in licenses.TEMPLATES.values() for p in group for w in licenses.WORD.findall(p.lower())}
    everyday = {"the", "under", "of", "to", "in", "and", "is", "this", "mit"}
    matcher = licenses.Matcher({w: 900_000 if w in everyday else common for w in words}, 5_000_000, licenses.TEMPLATES)
    name, score = matcher.scan(text)
    assert (name if score >= 0.75 else None) == license


# --- classifiers

def test_language_of_held_out_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, "en", "s", 0), (-2, "12 !?", "fr", "s", 5), (-3, "", None, None, 0)], docs.schema)
    out = language.identify_language(docs.union(odd)).toPandas()
    assert (out[out.doc_id < 0].lang_pred == "und").all() and (out.held_out == out.doc_id.map(held_out)).all()
    real = out[(out.doc_id >= 0) & out.held_out]
    assert (real.lang_pred == real.lang).mean() > 0.95 and out.score.between(0, 1).all()


def test_language_without_labels(spark):
    docs = documents(spark, [(1, "text"), (2, None)]).withColumn("lang", F.lit(None).cast("string"))
    assert [r.lang_pred for r in language.identify_language(docs).collect()] == ["und", "und"]
    assert language.identify_language(docs.limit(0)).collect() == []


def test_toxicity_of_held_out_rows(spark):
    # Made-up words: toxic texts hold "grumpf" with endings that never repeat.
    rng = np.random.default_rng(1)
    rows, labels = [], []
    for i in range(1200):
        words = ["".join(rng.choice(["la", "mi", "to", "re", "su"], 3)) for _ in range(60)]
        toxic = i % 4 == 0
        if toxic:
            words[10] = "grumpf" + "".join(rng.choice(list("abcdefgh"), 4))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = documents(spark, [*rows, (5000, None), (5001, ""), (5002, "la " * 400_000)])
    out = toxicity.score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).toPandas()
    assert len(out) == 1203 and out.score.between(0, 1).all()
    test = out[out.held_out].merge(pd.DataFrame(labels, columns=["doc_id", "toxic"]), on="doc_id")
    assert (test.predicted == test.toxic).mean() > 0.98
    none = toxicity.score_toxicity(docs.limit(3), spark.createDataFrame([], "doc_id long, toxic int")).collect()
    assert [r.score for r in none] == [0.0] * 3


def test_long_texts_score_like_short_ones(monkeypatch):
    text = "some words that go on " * 40 + "and end"
    whole = toxicity.runs(text)
    monkeypatch.setattr(toxicity, "STEP_CHARS", 10)
    assert np.array_equal(toxicity.runs(text), whole)


@pytest.mark.parametrize(("letters", "expression"), [
    ("абвгдежзиклмнопрст", "щюфыц"), ("abcdefghiklmnopqrst0123456789", "4877"), ("的一是不了人我在有他这中大来上国", "坏蛋")])
def test_toxic_expressions_in_any_script(spark, letters, expression):
    # Made-up words: toxic texts hold one expression more, which others hold in another order.
    rng = np.random.default_rng(2)
    rows = []
    for i in range(800):
        words = ["".join(rng.choice(list(letters), 5)) for _ in range(60)]
        words[20] = expression if i % 4 == 0 else expression[::-1]
        rows.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    out = toxicity.score_toxicity(documents(spark, rows), labels).toPandas()
    test = out[out.held_out]
    assert (test.predicted == (test.doc_id % 4 == 0)).mean() > 0.98


def test_greek_passages_are_found_whatever_follows_a_word(spark):
    docs = spark.createDataFrame([(1, "ΟΔΟΣ.ΑΒ ΓΔ"), (2, "ΟΔΟΣ ΑΒ")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "ΟΔΟΣ ΑΒ ΓΔ")], "item_id string, text string")
    found = {r.doc_id: r.n_hit for r in decontaminate.mark_contamination(docs, items).collect()}
    assert found == {1: 3, 2: 0}
