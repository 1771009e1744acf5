"""Single stages of the corpus pipeline on small rows."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, "s", len(text or "")) for i, text, lang in rows], SCHEMA)


@pytest.mark.parametrize("lang", [None, "en"])
def test_language_stage_drops_only_texts_without_a_letter(spark, lang):
    rows = [(i, f"some text {i}", lang) for i in range(8)] + [(10, "12 !?", lang), (11, "", lang), (12, None, lang)]
    left = corpus_pipeline.keep_known_language(spark, documents(spark, rows), "")
    assert left.columns == documents(spark, rows).columns
    assert sorted(r.doc_id for r in left.collect()) == list(range(8))


def test_one_of_near_copies_stays_whatever_the_ids(spark):
    # Made up for the test: a row twice, copies without an id, and two texts that share an id.
    first, second, third = (" ".join(f"{name}{i}" for i in range(30)) for name in "abc")
    rows = [(1, first, "en"), (1, first, "en"), (2, first + " more", "en"), (7, first, "en"), (7, second, "en"),
            (None, first, "en"), (None, third, "en"), (None, third, "en"), (None, third, "de")]
    left = corpus_pipeline.keep_one_of_near_copies(spark, documents(spark, rows), "")
    assert left.columns == documents(spark, rows).columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, third), (1, first), (7, second)]


def test_whole_pipeline_keeps_clean_documents(spark, tmp_path):
    # Made up for the test: clean texts, a near copy, a benchmark passage and a line that ten texts share.
    clean = [(i, " ".join(f"word{i}x{k}" for k in range(40)), "en") for i in range(12)]
    leak = " ".join(f"question{k}" for k in range(20))
    rows = [(i, text + "\nread more here", lang) for i, text, lang in clean]
    rows += [(20, clean[3][1] + " end", "en"), (21, "before " + leak + " after", "en"), (22, None, "en"), (23, "12", "en")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert left == {i: text + ("\nread more here" if i == 0 else "") for i, text, _ in clean}


def test_pipeline_of_an_empty_table_is_empty(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
