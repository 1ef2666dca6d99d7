"""Licences of files, from their own text or from the nearest directory that declares one.

Each line of a file, and the file as a whole, is compared with licence templates by the
cosine of TF-IDF word vectors. Files without a licence of their own take that of the nearest
directory above them that holds a licence file.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.session import materialize

from . import text as tx

#: Opening sentences and usual notices, by SPDX identifier.
TEMPLATES: dict[str, list[str]] = {
    "MIT": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "GNU General Public License Version 3, 29 June 2007"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2",
                "GNU General Public License Version 2, June 1991"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC0-1.0": ["CC0 1.0 Universal", "To the extent possible under law, all copyright is waived"],
}
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice|unlicense)(\.[a-z]+)?$"

_PLAIN = tx.FOLD.copy()
_PLAIN[[k for k in range(128) if not chr(k).isalnum() and k != 10]] = 32


def _terms(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """The place of each word in the sorted vocabulary, or -1."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, -1)


def _similar(unit: np.ndarray, term: np.ndarray, n: int, weights: np.ndarray, rare: float,
             templates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best template of each of ``n`` units, and its cosine. Words outside the templates
    weigh ``rare`` each and match nothing."""
    hit = term >= 0
    some = np.unique(unit[hit])
    best, score = np.zeros(n, np.int64), np.zeros(n)
    for begin in range(0, len(some), 4096):
        own = some[begin:begin + 4096]
        a, b = np.searchsorted(unit, (own[0], own[-1] + 1))
        inside = np.flatnonzero(hit[a:b]) + a
        rows = np.bincount(np.searchsorted(own, unit[inside]) * len(weights) + term[inside],
                           minlength=len(own) * len(weights)).reshape(len(own), -1) * weights
        others = np.bincount(unit[a:b][~hit[a:b]] - own[0], minlength=own[-1] - own[0] + 1)[own - own[0]]
        cosine = rows @ templates.T / np.sqrt((rows**2).sum(axis=1) + others * rare**2)[:, None]
        best[own], score[own] = cosine.argmax(axis=1), cosine.max(axis=1)
    return best, score


def match_templates(files: DataFrame, path_column: str = "path", templates: dict[str, list[str]] = TEMPLATES,
                    least: float = 0.7) -> DataFrame:
    """``license`` and ``similarity`` of each file's own text, by its path; null below ``least``."""
    names = [name for name, texts in templates.items() for _ in texts]
    words = tx.find_words(pa.array([t for texts in templates.values() for t in texts]), _PLAIN)
    vocabulary = np.unique(words.hashes())

    def frequencies(batches):
        seen = np.zeros(len(vocabulary) + 1, np.int64)
        for part in tx.slices(batches):
            found = tx.find_words(part.column("text"), _PLAIN)
            term = _terms(found.hashes(), vocabulary)
            text = np.repeat(np.arange(part.num_rows), found.counts())
            pairs = np.unique(text[term >= 0] * len(vocabulary) + term[term >= 0])
            seen[:-1] += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
            seen[-1] += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], ["term", "n"])

    total = np.zeros(len(vocabulary) + 1)
    for term, n in (files.select("text").mapInArrow(frequencies, "term long, n long")
                    .groupBy("term").agg(F.sum("n")).collect()):
        total[term] = n
    weights, rare = np.log((1 + total[-1]) / (1 + total[:-1])) + 1, np.log(1 + total[-1]) + 1
    rows = np.zeros((len(names), len(vocabulary)))
    np.add.at(rows, (np.repeat(np.arange(len(names)), words.counts()), _terms(words.hashes(), vocabulary)), 1)
    rows *= weights
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)

    def match(batches):
        for part in tx.slices(batches):
            found, n = tx.find_words(part.column("text"), _PLAIN), part.num_rows
            term = _terms(found.hashes(), vocabulary)
            text = np.repeat(np.arange(n), found.counts())
            whole, score = _similar(text, term, n, weights, rare, rows)
            starts, _ = tx.lines(found.data, found.edges)
            line = np.searchsorted(starts, found.starts, "right") - 1
            by_line, line_score = _similar(line, term, len(starts), weights, rare, rows)
            order = np.argsort(line_score, kind="stable")  # the best line is written last
            own = np.searchsorted(found.edges, starts[order], "right") - 1
            top, top_score = np.zeros(n, np.int64), np.zeros(n)
            inside = own < n
            top[own[inside]], top_score[own[inside]] = by_line[order][inside], line_score[order][inside]
            best, score = np.where(top_score > score, top, whole), np.maximum(top_score, score)
            enough = score >= least
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.array(names, object)[best], pa.string(), mask=~enough),
                 pa.array(np.minimum(score, 1), mask=~enough)], [part.schema.names[0], "license", "similarity"])

    return files.select(path_column, "text").mapInArrow(match, f"`{path_column}` string, license string, similarity double")


def scan_licenses(files: DataFrame, path_column: str = "path", templates: dict[str, list[str]] = TEMPLATES,
                  least: float = 0.7) -> DataFrame:
    """``license``, ``similarity`` and ``origin`` of every file, by its path.

    ``origin`` is the file's own path, or that of the licence file it inherits from; all three
    are null if there is none. Of several licence files in one directory the first by name
    counts. Null and empty texts have no licence of their own, and null paths inherit nothing.
    Repeated rows each get their row; other columns are ignored.
    """
    own = materialize(match_templates(files, path_column, templates, least).withColumnRenamed(path_column, "path"))
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    declared = (own.where(F.col("path").rlike(LICENCE_FILE) & F.col("license").isNotNull())
                .groupBy(folder.alias("above")).agg(F.min(F.struct("path", "license", "similarity")).alias("given")))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, F.lit(1), k), "/"))
    nearest = (own.select(folder.alias("folder")).where("folder is not null").distinct()
               .select("folder", F.explode(F.array_distinct(above)).alias("above")).join(declared, "above")
               .groupBy("folder").agg(F.max_by("given", F.length("above")).alias("given")))
    mine = F.col("license").isNotNull()
    return (own.withColumn("in", folder).join(nearest, F.col("in") == F.col("folder"), "left")
            .select(F.col("path").alias(path_column), F.coalesce("license", "given.license").alias("license"),
                    F.coalesce("similarity", "given.similarity").alias("similarity"),
                    F.when(mine, F.col("path")).otherwise(F.col("given.path")).alias("origin")))
