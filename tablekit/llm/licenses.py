"""Find the licence of every file: from its own text, or else from the nearest folder above.

Each line, each paragraph and each run of words as long as a template is compared with licence
templates by the cosine of their TF-IDF vectors. Runs go on over line breaks and comment marks,
so what stands around a notice doesn't hide it. Files without a licence of their own take that
of the licence file in the nearest folder above them.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.folds import chunks_of
from tablekit.llm.text import stage

#: Public licence notices by SPDX identifier: the usual short forms and the standard header or grant.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
}
#: Names of files that speak for their whole folder.
LICENSE_FILE = r"(?i)^(licen[cs]e|copying)([.\-].*)?$"
WORD = re.compile(r"\w+(?:\.\d+)*")


def document_frequencies(texts: DataFrame, vocabulary: frozenset[str]) -> tuple[dict[str, int], int]:
    """In how many of all texts each word of ``vocabulary`` occurs, and the number of texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            found[""] += len(batch)
            for text in batch["text"]:
                found.update(vocabulary.intersection(WORD.findall(text.lower())))
        yield pd.DataFrame(list(found.items()), columns=["word", "n"])

    counts = texts.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {r["word"]: r["n"] for r in counts.collect()}
    return found, found.pop("", 0)


class Matcher:
    """Cosine of a passage to each template. Words of no template weigh as much as the rarest word."""

    def __init__(self, frequencies: dict[str, int], n_texts: int, templates: dict[str, list[str]],
                 threshold: float = 0.75):
        self.threshold = threshold
        self.rare = log(2 + n_texts)
        self.weights = {}
        self.postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        self.names = []
        self.lengths: list[int] = []
        self.naming: list[set[str]] = []  # words of the identifier, but for numbers, that the template holds
        for name, passages in templates.items():
            for passage in passages:
                counts = Counter(WORD.findall(passage.lower()))
                for word in counts:
                    self.weights[word] = log((2 + n_texts) / (1 + frequencies.get(word, 0)))
                length = sqrt(sum((n * self.weights[w]) ** 2 for w, n in counts.items()))
                for word, n in counts.items():
                    self.postings[word].append((len(self.names), n * self.weights[word] / length))
                self.names.append(name)
                self.lengths.append(counts.total())
                self.naming.append({w for w in WORD.findall(name.lower()) if w in counts and w.isalpha()})
        # Row 0 stands for all words of no template.
        self.codes = {word: i for i, word in enumerate(self.weights, 1)}
        self.squares = np.array([self.rare, *self.weights.values()]) ** 2
        self.parts = np.zeros((len(self.names), len(self.squares)))
        for word, found in self.postings.items():
            for template, part in found:
                self.parts[template, self.codes[word]] = part

    def best(self, passage: str) -> tuple[float, str]:
        counts = Counter(WORD.findall(passage.lower()))
        scores: dict[int, float] = defaultdict(float)
        squares = 0.0
        for word, n in counts.items():
            weight = n * self.weights.get(word, self.rare)
            squares += weight * weight
            for template, part in self.postings.get(word, ()):
                scores[template] += weight * part
        if not scores:
            return 0.0, ""
        template = max(scores, key=lambda t: (scores[t], -t))
        return scores[template] / sqrt(squares), self.names[template]

    def runs(self, text: str) -> Iterator[tuple[float, str]]:
        """Score and licence of the runs of words, each as long as a template, that reach the threshold.

        A run must hold the words that name the licence: short notices of two licences differ in little else.
        """
        words = WORD.findall(text.lower())
        codes = np.fromiter((self.codes.get(w, 0) for w in words), np.intp, len(words))
        present = np.bincount(codes, minlength=len(self.squares)) > 0
        # No run is closer to a template than the template's words that the text holds at all.
        within_reach = np.flatnonzero(self.parts**2 @ present >= self.threshold**2 - 1e-6)
        if not len(words) or not len(within_reach):
            return
        squares = np.concatenate(([0.0], np.cumsum(self.squares[codes])))
        for template in within_reach:
            name, naming, length = self.names[template], self.naming[template], min(self.lengths[template], len(words))
            products = np.concatenate(([0.0], np.cumsum((self.parts[template] * np.sqrt(self.squares))[codes])))
            product = products[length:] - products[:-length]
            # A word that occurs twice in a run adds more to its length than this, so no run is missed.
            most = product / np.sqrt(np.maximum(squares[length:] - squares[:-length], 1e-9))
            near = np.flatnonzero(most >= self.threshold - 1e-6)
            for run, value in {tuple(words[i : i + length]): product[i] for i in near}.items():
                if naming.issubset(run):
                    weights = (n * self.weights.get(w, self.rare) for w, n in Counter(run).items())
                    score = value / sqrt(sum(w * w for w in weights))
                    if score >= self.threshold:
                        yield float(score), name

    def scan(self, text: str) -> tuple[str | None, float]:
        """The best match of any line or paragraph, or of a run of words that reaches the threshold."""
        lines = text.split("\n")
        passages = set(lines) | ({" ".join(p.split("\n")) for p in re.split(r"\n\s*\n", text)} if len(lines) > 1 else set())
        score, name = max((*(self.best(p) for p in passages), *self.runs(text)), default=(0.0, ""))
        return name or None, min(score, 1.0)


def inherit(files: DataFrame) -> DataFrame:
    """For each folder of ``files`` the licence of its nearest licence file, its own included."""
    stated = files.where(F.col("stated").isNotNull() & F.col("file_name").rlike(LICENSE_FILE)).groupBy("folder").agg(
        F.max_by("stated", F.struct("score", "stated")).alias("license"))
    parts = F.split("folder", "/")
    folders = files.select("folder").distinct().select("folder", F.explode_outer(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above"))
    above = folders.join(stated.withColumnRenamed("folder", "above"), "above")
    return above.groupBy("folder").agg(F.max_by(F.struct("license", F.col("above").alias("license_folder")),
                                                F.length("above")).alias("inherited"))


def scan_licenses(files: DataFrame, threshold: float = 0.75, path: str = "path", text: str = "text",
                  templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """``files`` without the text, with ``stated``, ``score``, ``license`` and ``license_folder``.

    ``stated`` is the licence that the file itself states, with a cosine ``score`` of at least
    ``threshold``. ``license`` is that or the inherited one; ``license_folder`` is where the latter
    comes from. A null text states nothing. A null path is a file in the top folder. Of several
    licence files in a folder the closest match counts, then the last name. Columns of the input
    with the added names are replaced.
    """
    added = ["stated", "score", "license", "license_folder"]
    rows = files.select(
        *[c for c in files.columns if c not in (*added, text)], F.coalesce(F.col(text), F.lit("")).alias("text"))
    vocabulary = frozenset(w for group in templates.values() for p in group for w in WORD.findall(p.lower()))
    matcher = Matcher(*document_frequencies(rows, vocabulary), templates, threshold)

    @F.pandas_udf("stated string, score double")
    def match(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([matcher.scan(t) for t in texts], columns=["stated", "score"])

    where = F.coalesce(F.col(path), F.lit(""))
    own = stage(rows.withColumn("_tk_match", match("text")).select(
        *[c for c in rows.columns if c != "text"],
        F.when(F.col("_tk_match.score") >= threshold, F.col("_tk_match.stated")).alias("stated"),
        F.col("_tk_match.score").alias("score"),
        F.regexp_extract(where, r"^(?:(.*)/)?[^/]*$", 1).alias("_tk_folder"),
        F.regexp_extract(where, r"[^/]*$", 0).alias("_tk_name"),
    ), "licenses")
    above = inherit(own.select("stated", "score", F.col("_tk_folder").alias("folder"), F.col("_tk_name").alias("file_name")))
    joined = own.join(above.withColumnsRenamed({"folder": "_tk_above", "inherited": "_tk_inherited"}),
                      F.col("_tk_folder") == F.col("_tk_above"), "left")
    return joined.select(
        *[c for c in rows.columns if c != "text"], "stated", "score",
        F.coalesce("stated", "_tk_inherited.license").alias("license"),
        F.when(F.col("stated").isNull(), F.col("_tk_inherited.license_folder")).alias("license_folder"),
    )
