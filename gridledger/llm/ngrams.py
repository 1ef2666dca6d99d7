"""Hashed character n-gram counts and their TF-IDF weights."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text as tx

#: Texts whose counts are held at once.
ROWS = 256

Counter = Callable[[pa.Array], np.ndarray]


def hashed_counts(symbols: np.ndarray, sizes: np.ndarray, grams: tuple[int, ...], bits: int) -> np.ndarray:
    """Counts of hashed runs of ``grams`` symbols, one row of ``2**bits`` for each text of ``sizes`` symbols."""
    buckets, n = 1 << bits, len(sizes)
    row = np.repeat(np.arange(n, dtype=np.int64) << bits, sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(symbols))
    counts = np.zeros(n * buckets, np.int64)
    run = np.zeros(len(symbols), np.uint32)
    shifted = symbols.astype(np.uint32) + np.uint32(1)
    for size in range(1, max(grams) + 1):
        run = run[:len(shifted) - size + 1] * np.uint32(0x01000193) + shifted[size - 1:]
        if size in grams:
            cell = ((run ^ (run >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - bits)
            counts += np.bincount((row[:len(run)] + cell)[left[:len(run)] >= size], minlength=len(counts))
    return counts.reshape(n, buckets)


def characters(grams: tuple[int, ...] = (1, 2, 3), bits: int = 12) -> Counter:
    """Counts n-grams of lower-cased characters."""
    def count(texts: pa.Array) -> np.ndarray:
        lowered = [(t or "").lower() for t in texts.to_pylist()]
        symbols = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
        return hashed_counts(symbols, np.array([len(t) for t in lowered], np.int64), grams, bits)
    return count


_SHAPES = np.full(256, ord("a"), np.uint8)
_SHAPES[:128] = np.arange(128)
_SHAPES[65:91], _SHAPES[97:123], _SHAPES[48:58] = ord("A"), ord("a"), ord("0")


def shapes(grams: tuple[int, ...] = (1, 2, 3, 4), bits: int = 11) -> Counter:
    """Counts n-grams of byte classes: upper case, other letters, digits, every sign by itself, and
    a class of its own for the start of a word that repeats the one before."""
    def count(texts: pa.Array) -> np.ndarray:
        words = tx.find_words(texts)
        hashes, classes = words.hashes(), _SHAPES[words.data]
        again = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        classes[words.starts[np.setdiff1d(again, words.first)]] = 1
        return hashed_counts(classes, np.diff(words.edges), grams, bits)
    return count


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit rows of ``log(1 + count) * idf``; a text without n-grams stays zero."""
    rows = np.log1p(counts, dtype=np.float32) * idf.astype(np.float32)
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
    return rows / np.where(norms > 0, norms, 1)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices small enough for their counts to fit in a few megabytes."""
    return tx.slices(batches, rows=ROWS)


def inverse_frequencies(texts: DataFrame, count: Counter, width: int) -> np.ndarray:
    """The inverse document frequency of each n-gram bucket over all ``texts``."""
    def run(batches):
        seen = np.zeros(width + 1, np.int64)
        for part in blocks(batches):
            seen[:width] += (count(part.column("text")) > 0).sum(axis=0)
            seen[width] += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1)), pa.array(seen)], ["bucket", "n"])

    total = np.zeros(width + 1)
    for bucket, n in (texts.select("text").mapInArrow(run, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        total[bucket] = n
    return np.log((1 + total[width]) / (1 + total[:width])) + 1


def weigh_all(texts: list[str], count: Counter, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of a bounded list of texts."""
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"])
    return np.vstack([weigh(count(part.column("text")), idf) for part in blocks(iter([batch]))]
                     or [np.zeros((0, len(idf)), np.float32)])
