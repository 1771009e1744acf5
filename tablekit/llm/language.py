"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over windows of fixed length, each filter's highest response in
a window is kept, and a softmax over these gives the probability of each language. The network
is trained with numpy on labelled text and applied to all windows of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.folds import HELD_OUT, chunks_of, fold

WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 8
#: Windows that go through the network together.
BATCH = 64
#: What a text without any letter, or no text, is predicted to be.
UNDETERMINED = "und"


def windows(text: str | None) -> np.ndarray:
    """The whole text as rows of ``WINDOW`` bytes with A to Z in lower case; zeros fill the last row."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    rows = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


class ByteNetwork:
    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = np.zeros((len(WIDTHS) * FILTERS + 1, len(languages)), np.float32)
        self.out[:-1] = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages)))

    def pool(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Highest response of each filter in each window, and where it is."""
        best, where = [], []
        for bank in self.filters:
            span = WINDOW - len(bank) + 1
            response = sum(bank[k].take(x.T[k : k + span], axis=0) for k in range(len(bank)))
            where.append(response.argmax(axis=0))
            best.append(response.max(axis=0))
        return np.maximum(np.concatenate(best, axis=1), 0), where

    def pair_tables(self) -> list[list[np.ndarray]]:
        """The filters as tables over two bytes at a time, which halves the look-ups; the last byte
        of a filter of odd width has a table of its own."""
        return [
            [(bank[k][:, None] + bank[k + 1]).reshape(-1, FILTERS) if k + 1 < len(bank) else bank[k]
             for k in range(0, len(bank), 2)]
            for bank in self.filters
        ]

    def pool_fast(self, x: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """The first result of ``pool``. Windows lie side by side so that numpy compares long rows."""
        single = np.ascontiguousarray(x.T)
        pairs = single[:-1].astype(np.intp) * 256 + single[1:]
        best = []
        for width, parts in zip(WIDTHS, tables, strict=True):
            span = WINDOW - width + 1
            response = parts[0].take(pairs[:span], axis=0)
            for i, part in enumerate(parts[1:], 1):
                response += part.take((pairs if len(part) > 256 else single)[2 * i : 2 * i + span], axis=0)
            best.append(response.max(axis=0))
        return np.maximum(np.concatenate(best, axis=1), 0)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        z = pooled @ self.out[:-1] + self.out[-1]
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def train(self, x: np.ndarray, y: np.ndarray, rounds: int = 8, rate: float = 0.05, seed: int = 0) -> None:
        """Adagrad on the cross-entropy; only the bytes under each highest response get a gradient."""
        rng = np.random.default_rng(seed)
        seen = [np.full_like(p, 1e-4) for p in (*self.filters, self.out)]
        for _ in range(rounds):
            order = rng.permutation(len(x))
            for start in range(0, len(order), 128):
                rows = order[start : start + 128]
                pooled, where = self.pool(x[rows])
                error = self.probabilities(pooled)
                error[np.arange(len(rows)), y[rows]] -= 1
                error /= len(rows)
                back = (error @ self.out[:-1].T) * (pooled > 0)
                steps = []
                for i, bank in enumerate(self.filters):
                    step, part = np.zeros_like(bank), back[:, i * FILTERS : (i + 1) * FILTERS]
                    for k in range(len(bank)):
                        under = x[rows][np.arange(len(rows))[:, None], where[i] + k]
                        np.add.at(step[k], (under, np.arange(FILTERS)[None, :]), part)
                    steps.append(step)
                steps.append(np.vstack([pooled.T @ error, error.sum(axis=0)]))
                for value, step, total in zip((*self.filters, self.out), steps, seen, strict=True):
                    total += step**2
                    value -= rate * step / np.sqrt(total)

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """Mean probability of each language over all windows of each text."""
        sums = np.zeros((len(texts), len(self.languages)))
        rows, owners, held, tables = [], [], 0, self.pair_tables()

        def run() -> None:
            x, owner = np.concatenate(rows), np.concatenate(owners)
            for start in range(0, len(x), BATCH):
                part = self.probabilities(self.pool_fast(x[start : start + BATCH], tables))
                np.add.at(sums, owner[start : start + BATCH], part)

        for i, text in enumerate(texts):
            rows.append(windows(text))
            owners.append(np.full(len(rows[-1]), i))
            held += len(rows[-1])
            if held >= 64 * BATCH:
                run()
                rows, owners, held = [], [], 0
        if rows:
            run()
        return sums / sums.sum(axis=1, keepdims=True)


def fit_network(docs: DataFrame, rows_per_language: int = 1500, windows_per_row: int = 4,
                doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> ByteNetwork | None:
    """Train on about ``rows_per_language`` labelled rows of each language; None without any.

    Rows are taken by a hash of their id, and ``windows_per_row`` windows from all over each text.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}") & (fold(doc_id) != HELD_OUT)).select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    share = F.create_map(*[F.lit(v) for l in languages for v in (l, rows_per_language / counts[l])])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                found = windows(text)
                rows = np.unique(np.linspace(0, len(found) - 1, windows_per_row).astype(int))
                yield pd.DataFrame({"lang": lang, "window": [found[r].tobytes() for r in rows]})

    sample = chosen.mapInPandas(cut, "lang string, window binary").toPandas()
    if sample.empty:
        return None
    sample = sample.sort_values(["lang", "window"])
    network = ByteNetwork(languages)
    x = np.frombuffer(b"".join(sample["window"]), np.uint8).reshape(-1, WINDOW)
    network.train(x, np.searchsorted(languages, sample["lang"]))
    return network


def identify_language(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                      rows_per_language: int = 1500) -> DataFrame:
    """``docs`` with ``held_out``, ``lang_pred`` and ``score``, the probability of the prediction.

    The text alone decides. A null text or one without a letter is ``und`` with score 0, as is
    every text when no row has a language to learn from. Columns of those names are replaced.
    """
    network = fit_network(docs, rows_per_language, doc_id=doc_id, text=text, lang=lang)
    own = [f for f in docs.schema.fields if f.name not in ("held_out", "lang_pred", "score")]
    names = [f.name for f in own]

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [network.predict(list(block)) for block in chunks_of(1000)([texts])]
        chances = np.concatenate(found) if found else np.zeros((0, len(network.languages)))
        best = chances.argmax(axis=1) if len(chances) else np.zeros(0, int)
        return pd.DataFrame({
            "lang_pred": np.array(network.languages, dtype=object)[best], "score": chances.max(axis=1, initial=0)})

    if network is None:
        guess = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    else:
        guess = predict(F.col(text))
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return docs.select(*names, guess.alias("_tk_guess")).select(
        *names,
        (fold(doc_id) == HELD_OUT).alias("held_out"),
        F.when(has_letter, F.col("_tk_guess.lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(has_letter, F.col("_tk_guess.score")).otherwise(0.0).alias("score"),
    )
