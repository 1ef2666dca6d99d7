"""Removal of passages that occur more than once in a corpus.

A window is a run of ``size`` consecutive words. Every word covered by a window
that starts anywhere else too is removed. Three steps find those windows:

1. Each window is represented by an anchor, the short word run inside it with the
   smallest hash. Equal windows have equal anchors, and neighbouring windows mostly
   share one, so there are few. Tasks count anchors in count-min sketches; the merged
   sketch never underestimates how often a window occurs.
2. Only windows estimated to repeat are shuffled, by anchor, and grouped exactly by
   a 128-bit hash of their words. A task first folds the repeats it sees itself, so a
   passage found in a third of the corpus arrives once per slice of text, not once per
   copy. Windows around a frequent phrase share its anchor but differ, so those of frequent
   anchors are spread over many tasks by their own hash, which equal windows share.
3. The covered word ranges go back to their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import text as tx
from .tables import read

GRAM = 8
#: The merged sketch has at most 2 rows of 2**30 bits, 256 MB; a fuller one only lets more windows through to step 2.
SKETCH_BITS = (16, 30)
SHARDS = 7
#: An anchor that slices report so often is frequent. Each reports it twice at most.
OFTEN = 255
#: Parts that the windows of a frequent anchor are spread over.
SPREAD = 256
KNOWN = np.uint32(2**32 - 1)


def _anchors(hashes: np.ndarray, begin: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Position of each window's anchor, and the hash of the word run at every position."""
    gram, n = min(GRAM, size), len(hashes)
    at = np.arange(n)
    runs = tx.span_hashes(hashes, at, np.minimum(at + gram, n))
    bits = np.uint64(max(n, 1).bit_length())
    low = (runs >> bits << bits) | at.astype(np.uint64)
    reach, width = 1, size - gram + 1
    while reach < width:  # smallest value of `reach` positions, doubled until it spans the window
        step = min(reach, width - reach)
        low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
        reach += step
    return (low[begin] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), runs


def _cells(anchors: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    for row in (1, 2):
        yield tx.mix(anchors, row) >> np.uint64(64 - bits)


def _count(size: int, bits: int):
    """Sketch cells of each slice's anchors, a cell twice if it was hit more than once."""
    def run(batches):
        for part in tx.slices(batches):
            words = tx.find_words(part.column("text"))
            begin, _ = tx.windows(words, size)
            if not len(begin):
                continue
            at, runs = _anchors(words.hashes(), begin, size)
            shards, payloads = [], []
            for row, cells in enumerate(_cells(runs[np.unique(at)], bits)):
                cell, count = np.unique(cells, return_counts=True)
                cell = np.repeat(cell, np.minimum(count, 2))
                shard = (cell >> np.uint64(bits - SHARDS)).astype(np.int64)
                inner = (cell & np.uint64((1 << bits - SHARDS) - 1)).astype(np.uint32)
                cuts = np.searchsorted(shard, np.arange((1 << SHARDS) + 1))
                for k in np.flatnonzero(np.diff(cuts)):
                    shards.append(row << SHARDS | int(k))
                    payloads.append(inner[cuts[k]:cuts[k + 1]].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), pa.array(payloads, pa.binary())],
                                             ["shard", "cells"])
    return run


def _merge(bits: int):
    """Add up each shard's cells and keep which reached two, as a bitmap, and which reached ``OFTEN``."""
    def run(batches):
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for shard, cells in zip(batch.column("shard").to_pylist(), batch.column("cells").to_pylist()):
                counts = seen.setdefault(shard, np.zeros(1 << bits - SHARDS, np.uint8))
                cell, more = np.unique(np.frombuffer(cells, np.uint32), return_counts=True)
                counts[cell] = np.minimum(counts[cell] + more, OFTEN)
        for shard, counts in seen.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()], pa.binary()),
                 pa.array([np.flatnonzero(counts == OFTEN).astype(np.uint32).tobytes()], pa.binary())],
                ["shard", "cells", "often"])
    return run


def window_sketch(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The merged sketch as a bitmap of cells hit at least twice, the first row's cells of frequent
    anchors in order, and the bits per row."""
    volume = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = int(min(max(int(volume).bit_length() - 4, SKETCH_BITS[0]), SKETCH_BITS[1]))
    merged = (texts.select("text").mapInArrow(_count(size, bits), "shard int, cells binary")
              .repartition("shard").mapInArrow(_merge(bits), "shard int, cells binary, often binary"))
    sketch = np.zeros((2 << SHARDS, 1 << bits - SHARDS - 3), np.uint8)
    frequent = [np.zeros(0, np.uint64)]
    for shard, cells, often in merged.toLocalIterator():
        sketch[shard] = np.frombuffer(cells, np.uint8)
        if shard < 1 << SHARDS:
            frequent.append(np.frombuffer(often, np.uint32) + np.uint64(shard << bits - SHARDS))
    return sketch.reshape(2, -1), np.sort(np.concatenate(frequent)), bits


def _binary(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """A binary column whose values are ``data`` cut at the given rows."""
    wide = data.itemsize * (data.shape[1] if data.ndim > 1 else 1)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [
        None, pa.py_buffer((cuts * wide).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _covered(row: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join windows, sorted by row and position, into word ranges: rows, ranges, and the cut of each row."""
    new = np.concatenate([[True], (row[1:] != row[:-1]) | (at[1:] > at[:-1] + size)]) if len(row) else row[:0] > 0
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row))[:len(first)] - 1
    ranges = np.column_stack([at[first], at[last] + size]).astype(np.uint32)
    rows, start = np.unique(row[first], return_index=True)
    return rows, ranges, np.append(start, len(first))


SUSPECT = "anchor long, {id}, text_key long, at binary, hashes binary"


def _suspects(size: int, bits: int, sketch):
    """Windows estimated to repeat: one row for each document and anchor, and ranges already known to repeat."""
    def run(batches):
        bitmap, frequent = sketch.value
        for part in tx.slices(batches):
            words = tx.find_words(part.column("text"))
            begin, doc = tx.windows(words, size)
            if not len(begin):
                continue
            hashes = words.hashes()
            at, runs = _anchors(hashes, begin, size)
            maybe = np.ones(len(runs), bool)
            for row, cells in enumerate(_cells(runs, bits)):
                cells = cells.astype(np.int64)
                maybe &= (bitmap[row][cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
            keep = maybe[at]
            begin, doc, at = begin[keep], doc[keep], at[keep]
            if not len(begin):
                continue
            both = np.column_stack([tx.span_hashes(x, begin, begin + size) for x in (hashes, tx.mix(hashes, 7))])
            order = np.argsort(both[:, 0], kind="stable")
            same = np.all(both[order][1:] == both[order][:-1], axis=1)
            twice = np.zeros(len(begin), bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            lead = np.ones(len(begin), bool)
            lead[order[1:][same]] = False
            where = (begin - words.first[doc]).astype(np.int64)

            def rows(anchor, of, places, payload, cuts):
                of = pa.array(of)
                return pa.RecordBatch.from_arrays(
                    [pa.array(anchor.astype(np.int64) if anchor.dtype != np.uint64 else anchor.view(np.int64)),
                     part.column(0).take(of), part.column("text_key").take(of),
                     _binary(places, cuts), payload], ["anchor", part.schema.names[0], "text_key", "at", "hashes"])

            if twice.any():
                of, ranges, cuts = _covered(doc[twice], where[twice], size)
                yield rows(np.arange(len(of)), of, ranges, _binary(both[:0], np.zeros(len(of) + 1, int)), cuts)
            where = np.where(twice, KNOWN, where).astype(np.uint32)[lead]
            both, at, doc = both[lead], at[lead], doc[lead]
            anchor = runs[at]
            hot = np.isin(next(_cells(anchor, bits)), frequent)
            if hot.any():
                share = np.where(hot, both[:, 0] % np.uint64(SPREAD) + np.uint64(1), np.uint64(0))
                anchor = np.where(hot, tx.mix(anchor + share, 5), anchor)
                order = np.lexsort((share, at))
                both, at, doc, where, anchor = both[order], at[order], doc[order], where[order], anchor[order]
            cuts = np.concatenate([[0], np.flatnonzero((np.diff(at) != 0) | (anchor[1:] != anchor[:-1])) + 1, [len(at)]])
            yield rows(anchor[cuts[:-1]], doc[cuts[:-1]], where, _binary(both, cuts), cuts)
    return run


def _confirm(size: int):
    """Group windows exactly. Rows come sorted by anchor; the last anchor's rows wait for the next batch."""
    def settle(table: pa.Table):
        table = table.combine_chunks()
        sizes = np.array([len(x) for x in table.column("hashes").to_pylist()], np.int64) // 16
        done = table.filter(pa.array(sizes == 0))
        yield from done.select([1, 2, 3]).to_batches()
        table, sizes = table.filter(pa.array(sizes > 0)), sizes[sizes > 0]
        if not table.num_rows:
            return
        both = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint64).reshape(-1, 2)
        at = np.frombuffer(b"".join(table.column("at").to_pylist()), np.uint32)
        row = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(both[:, 0], kind="stable")
        new = np.concatenate([[True], np.any(both[order][1:] != both[order][:-1], axis=1)])
        group = np.cumsum(new) - 1
        found = (np.bincount(group) > 1) | (np.bincount(group, at[order] == KNOWN) > 0)
        hit = np.zeros(len(at), bool)
        hit[order] = found[group]
        hit &= at != KNOWN
        of, ranges, cuts = _covered(row[hit], at[hit].astype(np.int64), size)
        of = pa.array(of)
        yield pa.RecordBatch.from_arrays(
            [table.column(1).combine_chunks().take(of), table.column(2).combine_chunks().take(of),
             _binary(ranges, cuts)], [table.schema.names[1], "text_key", "at"])

    def run(batches):
        wait, rows = [], 0
        for batch in batches:
            wait.append(batch)
            rows += batch.num_rows
            if rows < 20_000:
                continue
            table = pa.Table.from_batches(wait)
            anchor = table.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut:
                yield from settle(table.slice(0, cut))
                wait = table.slice(cut).to_batches()
            rows = len(anchor) - cut
        if wait:
            yield from settle(pa.Table.from_batches(wait))
    return run


def _cut(layout: bool):
    """Drop the words of each text that lie in its ranges."""
    def run(batches):
        for batch in batches:
            texts, found = batch.column("text").to_pylist(), batch.column("found").to_pylist()
            n_words, n_removed, kept = [], [], []
            for text, ranges in zip(texts, found):
                if layout and not ranges:
                    n_words.append(len((text or "").encode().split()))
                    n_removed.append(0)
                    kept.append(text)
                    continue
                words = (text or "").encode().split()
                n_words.append(len(words))
                if not ranges:
                    n_removed.append(0)
                    kept.append(b" ".join(words).decode())
                    continue
                edge = np.zeros(len(words) + 1, np.int64)
                for first, end in np.frombuffer(b"".join(ranges), np.uint32).reshape(-1, 2).tolist():
                    edge[first] += 1
                    edge[end] -= 1
                stay = np.cumsum(edge)[:-1] == 0
                n_removed.append(int(len(words) - stay.sum()))
                if layout:
                    spans = tx.find_words(pa.array([text]))
                    begin = np.append(spans.starts, len(spans.data))
                    turns = np.flatnonzero(np.diff(np.concatenate([[False], stay, [False]])))
                    raw = spans.data.tobytes()
                    parts = [raw[begin[a]:begin[b]] for a, b in turns.reshape(-1, 2)]
                    kept.append(b"".join(parts).decode().rstrip(" \t\n\r\x0b\x0c"))
                else:
                    kept.append(b" ".join([w for w, s in zip(words, stay.tolist()) if s]).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.string()), *batch.columns[3:]],
                [batch.schema.names[0], "n_words", "n_removed", "kept", *batch.schema.names[3:]])
    return run


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", size: int = 35,
                             layout: bool = True, carry: bool = False) -> DataFrame:
    """Each document's id, ``n_words``, ``n_removed`` and the ``kept`` text; with ``carry`` also
    ``rest``, a struct of its other columns.

    With ``layout`` the white space between kept words stays as it was; without it they
    are joined by one space. Every occurrence of a repeated window is removed, and windows
    are judged on the input. A null text has no words (its kept text is null with
    ``layout``, else empty), and texts shorter than a window lose nothing. Repeated rows,
    with the same or another id, repeat each other's windows.
    """
    spark = docs.sparkSession
    others = [f"`{c}`" for c in docs.columns if c not in (id_column, "text")] if carry else []
    rest = [F.struct(*others).alias("rest")] if others else []
    whole = docs.select(F.col(id_column), "text", F.xxhash64("text").alias("text_key"), *rest)
    texts = whole.select(id_column, "text", "text_key")
    bitmap, frequent, bits = window_sketch(texts, size)
    sketch = spark.sparkContext.broadcast((bitmap, frequent))
    kind = f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}"
    found = (texts.mapInArrow(_suspects(size, bits, sketch), SUSPECT.format(id=kind))
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_confirm(size), f"{kind}, text_key long, at binary")
             .groupBy(F.col(id_column).alias("found_id"), F.col("text_key").alias("found_key"))
             .agg(F.collect_list("at").alias("found")))
    return (whole.join(found, F.col(id_column).eqNullSafe(F.col("found_id"))
                       & (F.col("text_key") == F.col("found_key")), "left")
            .select(id_column, "text", "found", *(["rest"] if others else []))
            .mapInArrow(_cut(layout), f"{kind}, n_words long, n_removed long, kept string" + (
                f", rest {whole.schema['rest'].dataType.simpleString()}" if others else "")))


def without_repeated_passages(docs: DataFrame, id_column: str = "doc_id", size: int = 35) -> DataFrame:
    """The documents, with all their columns, less the words of repeated windows. A document of
    which no word is left goes; one that had none stays. ``n_chars`` follows the text."""
    cut = remove_repeated_passages(docs, id_column, size, carry=True).where("n_removed = 0 or n_removed < n_words")
    new = {id_column: F.col(id_column), "text": F.col("kept")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("n_removed") > 0, F.length("kept")).otherwise(F.col("rest.n_chars")).cast(
            docs.schema["n_chars"].dataType)
    return cut.select(*(new.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without its repeated 35-word windows, as counts and a digest."""
    return (remove_repeated_passages(read(spark, root, "documents"), layout=False)
            .select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")))
