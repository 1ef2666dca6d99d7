"""Packing of documents into training sequences whose lengths are powers of two.

A document's tokens are cut into as many full sequences as they fill, and the rest into the
powers of two that add up to its length. Every piece is a sequence of its own, so none crosses
documents and none needs padding; sequences of equal length share a bucket, from which batches
are drawn. No rows move between tasks.
"""

from __future__ import annotations

import base64
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import text as tx
from .tables import read

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bits of a sequence id below its bucket: task and row, as Spark numbers them.
ROW_BITS = 59


class ByteTokens:
    """A byte-level vocabulary, sent to tasks as file contents and set up once in each process.

    ``tiktoken`` gives the same ids as ``tokenizers`` in a third of the time, but fails on
    very long runs of white space; those texts go to ``tokenizers``.
    """

    def __init__(self, folder: str, name: str):
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as ranks, \
                open(os.path.join(folder, f"{name}.json"), encoding="utf-8") as whole:
            self._ranks, self._whole = ranks.read(), whole.read()

    @cached_property
    def fast(self) -> tiktoken.Encoding:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self._ranks.splitlines())}
        return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def whole(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._whole)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text. Names of special tokens in it are ordinary text."""
        try:
            return self.fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)


def binary_lengths(n: int, longest: int) -> list[int]:
    """``n`` as a sum of as many ``longest`` as fit and falling powers of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def _pieces(vocabulary, end_id: int, longest: int):
    def run(batches):
        for part in tx.slices(batches):
            rows, starts, lengths, ids, totals = [], [], [], [], []
            for row, text in enumerate(part.column("text").to_pylist()):
                found = np.append(vocabulary.value.encode(text or ""), np.uint32(end_id)).astype("<u4")
                start = 0
                for length in binary_lengths(len(found), longest):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    ids.append(found[start:start + length].tobytes())
                    totals.append(len(found))
                    start += length
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()), pa.array(totals, pa.int64())],
                [part.schema.names[0], "start", "length", "ids", "doc_tokens"])
    return run


def pack_documents(docs: DataFrame, id_column: str = "doc_id", longest: int = 2048, end_id: int = 1,
                   folder: str | None = None, vocabulary: str = "byte_bpe_50k") -> DataFrame:
    """One row per piece: ``start`` in its document, ``length``, ``ids`` (little-endian, 32 bits each),
    ``doc_tokens``, ``sequence_id`` and its ``offset`` there, which is always 0.

    ``longest`` is a power of two. Every document ends with ``end_id``, which is all that a null or
    empty text has. Sequence ids of equal length lie together, shorter ones first. Repeated rows
    each get their pieces, other columns are ignored, and an empty table gives an empty result.
    The vocabulary's files lie in ``folder``, by default the one that ``TOKENIZER_DIR`` names.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    tokens = docs.sparkSession.sparkContext.broadcast(
        ByteTokens(folder or os.environ["TOKENIZER_DIR"], vocabulary))
    kind = docs.schema[id_column].dataType.simpleString()
    bucket = F.log2("length").cast("long")
    return (docs.select(id_column, "text")
            .mapInArrow(_pieces(tokens, end_id, longest),
                        f"`{id_column}` {kind}, start long, length long, ids binary, doc_tokens long")
            .withColumns({"sequence_id": F.shiftleft(bucket, ROW_BITS) + F.monotonically_increasing_id(),
                          "offset": F.lit(0).cast("long")}))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every token of every document went, with a checksum of each piece's ids."""
    return pack_documents(read(spark, root, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
