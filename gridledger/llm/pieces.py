"""SentencePiece encoding by streaming Viterbi search, and decoding.

The search keeps the best path to each position of a window a few pieces long. As soon as the
paths to all positions from which a piece may still start run through one boundary, the ids
up to it are final and leave the window. Memory so depends on the longest piece and not on
the text.

No piece of the usual vocabularies continues over a space or a line feed, so all paths meet there
at once. Texts are cut at these places, and each cut is searched by itself, unless its ids are
remembered. Only a cut longer than a window needs the streaming search.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read

SPACE = "▁"
#: Stands for a literal U+2581 of a text while spaces are written as U+2581; no text can hold it.
LITERAL = "\ud800"
#: Distinct cuts a worker remembers, and as many again that it met before them.
REMEMBERED = 100_000


@dataclass
class Vocabulary:
    """Pieces with their scores, and how to write each id."""

    ids: dict[str, tuple[int, float]]
    written: list[bytes]
    byte_ids: list[int]
    unknown: int
    longest: int = 0
    #: For each character a piece may begin with: what may follow it, and the id (or -1) and score of
    #: the piece that ends with it.
    tree: dict[str, tuple[dict, int, float]] = field(default_factory=dict)
    unknown_score: float = 0.0
    cuts: re.Pattern | None = None
    #: Ids of the distinct cuts searched so far; a worker keeps them from task to task.
    known: dict[str, bytes] = field(default_factory=dict)
    older: dict[str, bytes] = field(default_factory=dict)

    def __post_init__(self):
        self.longest = max(map(len, self.ids), default=1)
        for piece, (number, score) in sorted(self.ids.items()):  # a piece comes before those it begins
            level = self.tree
            for character in piece[:-1]:
                level = level.setdefault(character, ({}, -1, 0.0))[0]
            level[piece[-1]] = {}, number, score
        self.unknown_score = min((s for _, s in self.ids.values()), default=0.0) - 10
        if not any(SPACE in p.lstrip(SPACE) for p in self.ids):
            apart = "".join(c for c in "\n\t\r" if not any(c in p for p in self.ids))
            self.cuts = re.compile(f"{SPACE}+[^{SPACE}{apart}]*|[^{SPACE}{apart}]+" + (f"|[{apart}]" if apart else ""))


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    ids, written, byte_ids = {}, [], [model.unk_id()] * 256
    for k in range(model.get_piece_size()):
        piece = model.id_to_piece(k)
        if model.is_byte(k):
            byte_ids[int(piece[3:-1], 16)] = k
            written.append(bytes([int(piece[3:-1], 16)]))
        elif model.is_unknown(k):
            written.append(" ⁇ ".encode())
        elif model.is_control(k) or model.is_unused(k):
            written.append(b"")
        else:
            ids[piece] = k, model.get_score(k)
            written.append(piece.replace(SPACE, " ").encode())
    return Vocabulary(ids, written, byte_ids, model.unk_id())


def _advance(text: str, at: int, last: int, score: list, back: list, vocabulary: Vocabulary) -> None:
    """Extend the best paths from the positions ``at`` to ``last`` by every piece that starts there."""
    tree, unknown = vocabulary.tree, vocabulary.unknown_score
    for start in range(at, last):
        here, end, level = score[start], start, tree
        for character in text[start:start + vocabulary.longest]:
            step = level.get(character)
            if step is None:
                break
            level, piece, gain = step
            end += 1
            if piece >= 0 and here + gain > score[end]:
                score[end] = here + gain
                back[end] = start, piece
        single = tree.get(text[start])
        if (single is None or single[1] < 0) and here + unknown > score[start + 1]:
            score[start + 1], back[start + 1] = here + unknown, (start, -1)


def _path(text: str, end: int, back: list, vocabulary: Vocabulary) -> list[int]:
    """Ids on the best path to ``end``; characters without a piece are written as their bytes."""
    found = []
    while end > 0:
        start, piece = back[end]
        if piece >= 0:
            found.append(piece)
        else:
            raw = (SPACE if text[start] == LITERAL else text[start]).encode()
            found.extend(vocabulary.byte_ids[b] for b in reversed(raw))
        end = start
    found.reverse()
    return found


def search(chunks: Iterable[str], vocabulary: Vocabulary) -> Iterator[array]:
    """Yield the ids of the best-scoring pieces of a text that comes in chunks."""
    reach, text, score, back, at = vocabulary.longest, "", [0.0], [(0, 0)], 0
    for chunk in chunks:
        for k in range(0, len(chunk), 4 * reach):
            more = chunk[k:k + 4 * reach]
            text += more
            score += [-inf] * len(more)
            back += [(0, 0)] * len(more)
            last = len(text) - reach
            if last <= at:
                continue
            _advance(text, at, last, score, back, vocabulary)
            at = last
            live = {p for p in range(at, len(text) + 1) if score[p] > -inf}
            while len(live) > 1:  # step the furthest path back until all have met
                far = max(live)
                live.remove(far)
                live.add(back[far][0])
            (met,) = live
            if met:
                yield array("i", _path(text, met, back, vocabulary))
                text, at, score = text[met:], at - met, [s - score[met] for s in score[met:]]
                back = [(start - met, piece) for start, piece in back[met:]]
    _advance(text, at, len(text), score, back, vocabulary)
    yield array("i", _path(text, len(text), back, vocabulary))


def _encode_cut(cut: str, vocabulary: Vocabulary) -> bytes:
    """Ids of a cut, which are remembered if it fits a window."""
    if len(cut) > 4 * vocabulary.longest:
        return b"".join(search([cut], vocabulary))
    ids = vocabulary.older.get(cut)
    if ids is None:
        score, back = [0.0] + [-inf] * len(cut), [(0, 0)] * (len(cut) + 1)
        _advance(cut, 0, len(cut), score, back, vocabulary)
        ids = array("i", _path(cut, len(cut), back, vocabulary)).tobytes()
    if len(vocabulary.known) >= REMEMBERED:
        vocabulary.older = vocabulary.known.copy()
        vocabulary.known.clear()
    vocabulary.known[cut] = ids
    return ids


def encode(text: str, vocabulary: Vocabulary) -> bytes:
    """Ids of a text as 32-bit integers."""
    if not text:
        return b""
    text = SPACE + text.replace(SPACE, LITERAL).replace(" ", SPACE)
    if not vocabulary.cuts:
        return b"".join(search([text], vocabulary))
    known = vocabulary.known
    return b"".join([known.get(cut) or _encode_cut(cut, vocabulary) for cut in vocabulary.cuts.findall(text)])


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text that ids write; bytes that form no character become U+FFFD."""
    return b"".join(map(vocabulary.written.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def _map(frame: DataFrame, column: str, kinds: str, vocabulary: Vocabulary, work) -> DataFrame:
    """``work`` on each value of a column: the id, then the columns of ``kinds``."""
    shared = frame.sparkSession.sparkContext.broadcast(vocabulary)
    id_column = frame.columns[0]

    def run(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                found = work(part.column(column), shared.value)
                yield pa.RecordBatch.from_arrays([part.column(0), *found.values()], [part.schema.names[0], *found])

    return frame.mapInArrow(run, f"`{id_column}` {frame.schema[id_column].dataType.simpleString()}, {kinds}")


def _encoded(texts: pa.Array, vocabulary: Vocabulary) -> tuple[list[bytes | None], pa.Array]:
    ids = [None if t is None else encode(t, vocabulary) for t in texts.to_pylist()]
    cuts = np.cumsum([0, *(len(x or b"") // 4 for x in ids)]).astype(np.int32)
    flat = np.frombuffer(b"".join(x or b"" for x in ids), np.int32)
    return ids, pa.ListArray.from_arrays(pa.array(cuts), pa.array(flat), mask=pa.array([x is None for x in ids]))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id") -> DataFrame:
    """``ids`` of every text, by document id, and the digest ``decoded_sha256`` of what they decode to.

    A null text has null ids and digest, an empty one no ids. Repeated rows each get their row;
    other columns are ignored.
    """
    def work(texts, vocabulary):
        raw, ids = _encoded(texts, vocabulary)
        digests = [None if x is None else sha256(decode(np.frombuffer(x, np.int32), vocabulary).encode()).hexdigest()
                   for x in raw]
        return {"ids": ids, "decoded_sha256": pa.array(digests, pa.string())}
    return _map(docs.select(id_column, "text"), "text", "ids array<int>, decoded_sha256 string", vocabulary, work)


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id") -> DataFrame:
    """The ``text`` that every row's ``ids`` write, null for null ids. Ids out of range fail."""
    def work(ids, vocabulary):
        return {"text": pa.array([None if x is None else decode(np.array(x, np.int64), vocabulary)
                                  for x in ids.to_pylist()], pa.string())}
    return _map(encoded.select(id_column, "ids"), "ids", "text string", vocabulary, work)


def encode_documents(docs: DataFrame, model_path: str | None = None, id_column: str = "doc_id") -> DataFrame:
    """``ids``, ``n_ids`` and ``decoded_sha256`` of every document.

    The model file is read on the driver, by default ``piece_bpe_32k.model`` in the folder
    ``TOKENIZER_DIR`` names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(docs, load_vocabulary(path), id_column).select(
        id_column, "ids", F.size("ids").alias("n_ids"), "decoded_sha256")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document as piece ids, with the digest of the text they decode to."""
    return encode_documents(read(spark, root, "documents"))
