"""Find and remove benchmark passages in documents.

Every run of ``width`` words of a benchmark item is a window; an item with fewer words is one
window as a whole. The hashes of all windows form a small set. One scan hashes every word
window of the documents and looks it up in the set; the words of each hit are then compared
with the words of the window, so equal hashes alone never count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.text import ascii_lower, once, stage, text_key

#: What stands between words once A to Z are lower case: all ASCII but digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The window set is broadcast up to this many rows of about 16 bytes; a larger one is joined by a shuffle.
MAX_BROADCAST_WINDOWS = 2_000_000


def words(text: Column) -> Column:
    """Words of a lower-cased text; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN), "")


def with_window_hashes(df: DataFrame, word_hashes: str, widths: list[int], out: str) -> DataFrame:
    """Add ``out``: the hashes of all windows of each width, widths one after the other.

    Windows of 2, 4, 8 ... words are each built from two of half the width, and any other
    width from those, so the work per word does not grow with the width.
    """
    def joined(left: str, right: str, step: int) -> Column:
        return F.expr(
            f"zip_with(slice({left}, 1, greatest(size({right}) - {step}, 0)), "
            f"slice({right}, {step} + 1, size({right})), (x, y) -> xxhash64(x, y))"
        )

    power, names = 1, {1: word_hashes}
    while power * 2 <= max(widths):
        names[power * 2] = f"_tk_run_{power * 2}"
        df = df.withColumn(names[power * 2], joined(names[power], names[power], power))
        power *= 2
    parts = []
    for width in widths:
        power = 1 << (width.bit_length() - 1)
        name, covered = names[power], power
        while covered < width:
            power = 1 << ((width - covered).bit_length() - 1)
            df = df.withColumn(f"_tk_run_{width}_{covered + power}", joined(name, names[power], covered))
            name, covered = f"_tk_run_{width}_{covered + power}", covered + power
        parts.append(name)
    return df.withColumn(out, F.concat(*parts) if len(parts) > 1 else F.col(parts[0]))


# The plain explode functions make the optimizer repeat the whole computation of the array in a filter
# for empty ones; the outer forms don't, and the null rows that they add join with nothing.


def _hashed(df: DataFrame, text: Column, widths: list[int]) -> DataFrame:
    """Add ``_tk_n``, the number of words, and ``_tk_hashes``, those of all windows.

    Only A to Z are folded. ``lower`` would write a Greek sigma by what follows the word.
    """
    df = df.withColumn("_tk_words", F.transform(words(ascii_lower(text)), lambda w: F.xxhash64(w)))
    return with_window_hashes(df.withColumn("_tk_n", F.size("_tk_words")), "_tk_words", widths, "_tk_hashes")


def _place(index: Column, n: Column, widths: list[int]) -> Column:
    """(start, width) of the window at ``index`` of the hashes of a text with ``n`` words."""
    before, out = F.lit(0), None
    for width in widths:
        count = F.greatest(n - width + 1, F.lit(0))
        hit = F.struct((index - before).alias("start"), F.lit(width).alias("width"))
        inside = index < before + count
        out = F.when(inside, hit) if out is None else out.when(inside, hit)
        before = before + count
    return out


def _passage(exact: Column, start: Column, width: Column) -> Column:
    return F.array_join(F.transform(F.sequence(F.lit(0), width - 1), lambda k: F.get(exact, start + k)), " ")


def find_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", width: int = 10) -> DataFrame:
    """One row per document that holds benchmark words.

    ``id`` and ``text_key`` name the document, ``hit_words`` are the positions of its hit words
    in order, and ``items`` the ids of the benchmark items, as sorted text.
    """
    items = (
        benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("item_text"))
        .withColumn("_tk_exact", words(ascii_lower(F.col("item_text"))))
        .where(F.size("_tk_exact") > 0)
    )
    widths = sorted(r[0] for r in items.select(F.least(F.size("_tk_exact"), F.lit(width))).distinct().collect())
    if not widths:
        return docs.sparkSession.createDataFrame(
            [], "id long, text_key long, hit_words array<int>, items array<string>"
        )
    windows = (
        _hashed(items, F.col("item_text"), widths)
        .select("item", "_tk_exact", "_tk_n", F.posexplode_outer("_tk_hashes").alias("index", "hash"))
        .withColumn("at", _place(F.col("index"), F.col("_tk_n"), widths))
        .where(F.col("at.width") == F.least("_tk_n", F.lit(width)))
        .select("hash", "item", _passage(F.col("_tk_exact"), F.col("at.start"), F.col("at.width")).alias("passage"))
    )
    windows = stage(windows.groupBy("hash", "passage").agg(F.collect_set("item").alias("items")), "windows")
    wanted = windows.select("hash").distinct()
    if wanted.count() <= MAX_BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)

    named = docs.select(F.col(doc_id).alias("id"), text_key(text).alias("text_key"), F.col(text).alias("text"))
    hits = (
        _hashed(named, F.col("text"), widths)
        .select("id", "text_key", "_tk_n", F.posexplode_outer("_tk_hashes").alias("index", "hash"))
        .join(wanted, "hash")
        .groupBy(F.col("id").alias("hit_id"), F.col("text_key").alias("hit_key"))
        .agg(F.collect_set(_place(F.col("index"), F.col("_tk_n"), widths)).alias("places"))
    )
    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    suspects = named.join(hits, same).dropDuplicates(["id", "text_key"])
    compared = suspects.select("id", "text_key", F.explode_outer(once(
        words(ascii_lower(F.col("text"))),
        lambda exact: F.transform("places", lambda p: F.struct(
            p["start"].alias("start"), p["width"].alias("width"),
            _passage(exact, p["start"], p["width"]).alias("passage"),
        )),
    )).alias("hit"))
    sure = compared.join(
        windows.select(F.col("passage").alias("wanted"), "items"), F.col("hit.passage") == F.col("wanted")
    )
    found = sure.groupBy("id", "text_key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(
            F.sequence("hit.start", F.col("hit.start") + F.col("hit.width") - 1)
        )))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    return found.select("id", "text_key", "hit_words", "items")


def mark_contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", width: int = 10) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``hit_words``, ``hit_items`` and ``contaminated``.

    A null or wordless text has no words and no hits; a null or wordless item has no window.
    Repeated items count once each, under their own ids. Rows that share id and text get the
    same result. Columns of the input with those five names are replaced.
    """
    found = find_passages(docs, benchmark, doc_id, text, item_id, item_text, width).select(
        F.col("id").alias("_tk_id"), F.col("text_key").alias("_tk_key"),
        F.col("hit_words").alias("_tk_hit"), F.col("items").alias("_tk_items"),
    )
    same = F.col(doc_id).eqNullSafe(F.col("_tk_id")) & (F.col("_tk_text_key") == F.col("_tk_key"))
    added = {
        "n_words": F.size(words(F.lower(F.col(text)))).cast("long"),
        "n_hit": F.coalesce(F.size("_tk_hit"), F.lit(0)).cast("long"),
        "hit_words": F.coalesce("_tk_hit", F.array().cast("array<int>")),
        "hit_items": F.coalesce("_tk_items", F.array().cast("array<string>")),
        "contaminated": F.col("_tk_hit").isNotNull(),
    }
    joined = docs.withColumn("_tk_text_key", text_key(text)).join(found, same, "left")
    return joined.select(*[c for c in docs.columns if c not in added], *[e.alias(n) for n, e in added.items()])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **names) -> DataFrame:
    """The documents without any benchmark passage, with their columns as they were."""
    found = find_passages(docs, benchmark, **names).select(
        F.col("id").alias("_tk_id"), F.col("text_key").alias("_tk_key")
    )
    doc_id, text = names.get("doc_id", "doc_id"), names.get("text", "text")
    same = F.col(doc_id).eqNullSafe(F.col("_tk_id")) & (text_key(text) == F.col("_tk_key"))
    return docs.join(found, same, "left_anti")


def cut_passages(docs: DataFrame, benchmark: DataFrame, **names) -> DataFrame:
    """``docs`` with the hit words, and what stands before each of them, cut from the text."""
    text = names.get("text", "text")
    marked = mark_contamination(docs, benchmark, **names)
    word = r"[0-9A-Za-z\x80-\x{10FFFF}]"
    other = r"[^0-9A-Za-z\x80-\x{10FFFF}]"
    kept = F.array_except(F.sequence(F.lit(0), F.col("n_words").cast("int") - 1), "hit_words")
    cut = once(
        F.regexp_extract_all(text, F.lit(f"{other}*{word}+"), F.lit(0)),
        lambda pieces: F.array_join(F.transform(kept, lambda i: F.get(pieces, i)), ""),
    )
    tail = F.regexp_extract(text, f"{other}*$", 0)
    return marked.withColumn(
        text, F.when(F.col("contaminated"), F.concat(cut, tail)).otherwise(F.col(text))
    ).select(*docs.columns)
