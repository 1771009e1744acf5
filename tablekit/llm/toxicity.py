"""Toxicity scores from runs of characters that are surely more frequent in toxic texts.

A Spark table counts in how many toxic and ordinary texts every run of a few characters occurs.
Runs are made of the real characters, so expressions in any script, or written with digits and
signs, can be learned, and the table grows with the labelled texts. A run's weight is the lower
end of a confidence interval of its log odds ratio: chance finds in few texts count little. Texts
are joined with the weighted runs, and a logistic regression turns the strongest weight and the
sum of all into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.folds import HELD_OUT, chunks_of, fit_logistic, fold
from tablekit.llm.text import stage

#: Lengths of runs in characters. Short ones are words in some scripts, long ones tell stems apart in others.
LENGTHS = (2, 3, 5)
#: Width of the confidence interval in standard errors, and the least weight: surely twice as frequent.
ERRORS, LEAST_WEIGHT = 2.5, float(np.log(2))
#: Fold that sets the weights of the regression; the counts come from the other two.
CALIBRATION = 3
#: Long texts are cut into runs in steps of this many characters.
STEP_CHARS = 1 << 20
#: Texts are first compared with this many bits that hold the remainders of the weighted runs. More
#: runs than that only make the join larger.
FILTER_BITS = 1 << 22
#: The weighted runs are broadcast up to this many; more are joined by a shuffle.
MAX_BROADCAST_RUNS = 1_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def runs(text: str, wanted: np.ndarray | None = None) -> np.ndarray:
    """The 64-bit hashes of all different runs in ``text``, without case and with single blanks.

    ``wanted`` tells for each remainder by its length whether hashes with it are of interest.
    """
    data = f" {' '.join(text.lower().split())} "
    out = []
    for start in range(0, len(data), STEP_CHARS):
        part = data[start : start + STEP_CHARS + max(LENGTHS) - 1]
        chars = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        for length in LENGTHS:
            span = max(len(chars) - length + 1, 0)
            hashes = np.full(span, length, np.uint64)
            for k in range(length):
                hashes = hashes * FACTOR + chars[k : k + span]
            hashes ^= hashes >> np.uint64(32)
            if wanted is not None:
                hashes = hashes[wanted[(hashes % np.uint64(len(wanted))).astype(np.intp)]]
            out.append(np.unique(hashes))
    return np.unique(np.concatenate(out)).view(np.int64)


def count_runs(texts: DataFrame) -> DataFrame:
    """In how many ``toxic`` and ``ordinary`` rows of (``text``, ``toxic``) each ``run`` occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in chunks_of(500)(batches):
            for toxic, rows in block.groupby("toxic"):
                found, n = np.unique(np.concatenate([runs(t) for t in rows["text"]]), return_counts=True)
                yield pd.DataFrame({"run": found, "toxic": n * toxic, "ordinary": n * (1 - toxic)})

    return texts.mapInPandas(count, "run long, toxic long, ordinary long").groupBy("run").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def weighted_runs(texts: DataFrame) -> DataFrame:
    """``run`` and ``weight`` of the runs that are surely more frequent in toxic rows of ``texts``."""
    rows = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, ordinary = F.col("toxic") + 0.5, F.col("ordinary") + 0.5
    odds = F.log(toxic / ordinary) - float(np.log((rows.get(1, 0) + 1) / (rows.get(0, 0) + 1)))
    weight = odds - ERRORS * F.sqrt(1 / toxic + 1 / ordinary)
    return stage(count_runs(texts).select("run", weight.alias("weight")).where(F.col("weight") >= LEAST_WEIGHT), "runs")


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, calibration_rows: int = 20_000,
                   taught_rows: int = 500_000, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (0 or 1).

    ``labels`` has ``doc_id`` and ``toxic``. The runs are counted in at most ``taught_rows`` labelled
    rows of two folds, and the regression from at most ``calibration_rows`` of a third one; a hash of
    the id picks them. So only the ids of the labelled rows move, and never the texts. Held-out rows
    teach neither. A null text counts as empty, and an empty text gets a score like any other.
    Without labels of both classes every score is the share of toxic labels, 0 if there are none.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    known = labels.where(F.col("toxic").isin(0, 1) & (fold("doc_id") != HELD_OUT)).select(
        F.col("doc_id").alias("label_id"), F.col("toxic").cast("int").alias("toxic"))
    taught = stage(known.where(fold("label_id") != CALIBRATION).orderBy(F.xxhash64("label_id"), "toxic").limit(
        taught_rows), "taught")
    weights = weighted_runs(texts.join(F.broadcast(taught), F.col("doc_id") == F.col("label_id")).select("text", "toxic"))
    remainders = weights.select(F.expr(f"cast(run & {FILTER_BITS - 1} as int)").alias("bit")).distinct().toPandas()["bit"]
    wanted = np.zeros(FILTER_BITS, bool)
    wanted[remainders.to_numpy(np.intp)] = True
    packed = np.packbits(wanted)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = np.unpackbits(packed).astype(bool)
        for block in chunks_of(1000)(batches):
            yield pd.DataFrame({
                "row": block["row"], "doc_id": block["doc_id"].array, "runs": [runs(t, wanted) for t in block["text"]]})

    kind = dict(texts.dtypes)["doc_id"]
    found = stage(texts.withColumn("row", F.monotonically_increasing_id()).mapInPandas(
        find, f"row long, doc_id {kind}, runs array<long>"), "text-runs")
    small = weights.count() <= MAX_BROADCAST_RUNS
    sums = found.select("row", F.explode("runs").alias("run")).join(F.broadcast(weights) if small else weights, "run").groupBy(
        "row").agg(F.max("weight").alias("strongest"), F.log1p(F.sum("weight")).alias("total"))
    names = ["strongest", "total"]
    evidence = stage(found.select("row", "doc_id").join(sums, "row", "left").select(
        "doc_id", *[F.coalesce(n, F.lit(0.0)).alias(n) for n in names]), "evidence")
    sample = (
        evidence.join(known.where(fold("label_id") == CALIBRATION), F.col("doc_id") == F.col("label_id"))
        .orderBy(F.xxhash64("doc_id")).limit(calibration_rows).select(*names, "toxic").toPandas()
    )
    if sample["toxic"].nunique() == 2:
        factors, base = fit_logistic(sample[names].to_numpy(), sample["toxic"].to_numpy())
        odds = F.lit(base)
        for name, factor in zip(names, factors, strict=True):
            odds = odds + F.lit(float(factor)) * F.col(name)
        score = 1 / (1 + F.exp(-F.greatest(F.least(odds, F.lit(30.0)), F.lit(-30.0))))
    else:
        score = F.lit(float(sample["toxic"].mean()) if len(sample) else 0.0)
    return evidence.select("doc_id", (fold("doc_id") == HELD_OUT).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
