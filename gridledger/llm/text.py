"""Words and rolling hashes of many texts at once, on the bytes of an Arrow column.

A word is a run of bytes other than space and 0x09-0x0D. Everything here is
vectorised over a slice of documents of a few megabytes, so a task's memory
does not depend on how many documents it reads, only on its longest one.

Hashes are polynomials over random values, modulo 2**64 and then mixed. Two
different short sequences agree with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
WHITE = np.zeros(256, bool)
WHITE[[32, *range(9, 14)]] = True
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32  # A-Z only, as every other byte may belong to a longer character

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread every bit of ``x`` over the whole result; one-to-one for a fixed seed."""
    x = x + np.uint64((seed * _BASE + 1) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span ``values[start:end]``, in time independent of the span lengths."""
    if len(_powers[0]) < len(values):
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(1 << max(16, (len(values) - 1).bit_length()), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[0][:len(values)], out=sums[1:])
    spans = sums[ends] - sums[starts]
    spans *= _powers[1][np.minimum(starts, len(_powers[1]) - 1)]
    return mix(spans)


@dataclass
class Words:
    """The words of a slice of documents: byte spans in ``data``, and where each document's words begin."""

    data: np.ndarray
    edges: np.ndarray   # byte offset of each document, and the end
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray   # index of each document's first word, and the number of words

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return span_hashes(_BYTE_VALUES[self.data], self.starts, self.ends)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and the offset of each text with the end; null counts as empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    edges = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[edges[0]:edges[-1]], edges.astype(np.int64) - edges[0]


def lines(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans of the lines of all texts, without their line feeds. A text ends its last line."""
    ends = np.union1d(np.flatnonzero(data == 10), edges[1:])
    if not len(ends):
        return ends, ends
    starts = np.concatenate([[0], ends[:-1] + (np.append(data, 0)[ends[:-1]] == 10)])
    # a text may begin right after another's last byte, where no line feed stands between
    return np.maximum(starts, edges[np.searchsorted(edges, ends, "left") - 1]), ends


def find_words(texts: pa.Array, table: np.ndarray | None = None) -> Words:
    """Split texts into words, after replacing every byte by its entry in ``table``, such as ``FOLD``."""
    data, edges = text_bytes(texts)
    if table is not None:
        data = table[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~WHITE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[edges] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    return Words(data, edges, starts, ends, np.searchsorted(starts, edges))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word of each run of ``size`` words within one document, and the
    number of the document."""
    room = np.maximum(words.counts() - size + 1, 0)
    doc = np.repeat(np.arange(len(room)), room)
    skipped = words.first[:-1] - np.concatenate([[0], np.cumsum(room)[:-1]]) if len(room) else room
    return np.arange(len(doc)) + skipped[doc], doc


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES, rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text and at most ``rows`` rows, one at least."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        begin, total = 0, np.cumsum(size, dtype=np.int64)
        while begin < batch.num_rows:
            before = total[begin - 1] if begin else 0
            end = max(begin + 1, min(begin + rows, int(np.searchsorted(total, before + limit, "right"))))
            yield batch.slice(begin, end - begin)
            begin = end
