"""Toxicity by a bidirectional gated recurrent network over character and word inputs.

Each word enters with how strongly it, and the character runs in it, point to toxic labels:
characters carry what is known of a stem to endings that were never seen. The network reads
windows of words in both directions, pools them by attention, and is trained in numpy. All
overlapping windows of a text are scored, and the highest one decides.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from . import text as tx
from .tables import fold, labelled_sample, read

WINDOW, STRIDE = 64, 48
HIDDEN = 8
BITS = 18
#: Labelled documents that the network is trained on.
SAMPLE = 8000

_WORD_BYTES = tx.FOLD.copy()
_WORD_BYTES[[k for k in range(128) if not chr(k).isalnum()]] = 0


@dataclass
class Tokens:
    """Words of some texts: buckets of each word and of each character run, and where they begin."""

    first: np.ndarray  # index of each text's first word, and the number of words
    word: np.ndarray
    run: np.ndarray
    cuts: np.ndarray   # index of each word's first run

    def features(self, word: np.ndarray, run: np.ndarray) -> np.ndarray:
        """Inputs of each word, from the evidence of its bucket and its runs' buckets."""
        if not len(self.word):
            return np.zeros((0, 3), np.float32)
        return np.column_stack([word, np.maximum.reduceat(run, self.cuts),
                                np.add.reduceat(run, self.cuts) / np.diff(np.append(self.cuts, len(run)))]
                               ).astype(np.float32)


def tokenize(texts: pa.Array) -> Tokens:
    """Words are runs of ASCII letters and digits, A-Z lower-cased, and of all other characters."""
    strings = [t or "" for t in texts.to_pylist()]
    raw = [t.encode() for t in strings]
    data = _WORD_BYTES[np.frombuffer(b"\0\0\0\0".join([b"", *raw, b""]), np.uint8)]
    edges = np.cumsum([0, *(len(t) + 4 for t in raw)])
    inside = np.concatenate([[False], data > 0, [False]])
    starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    shift = np.uint64(64 - BITS)
    word = (tx.span_hashes(data.astype(np.uint64), starts, ends) >> shift).astype(np.int64)
    wide = data.astype(np.uint64)
    run = wide[:-3] | wide[1:-2] << np.uint64(8) | wide[2:-1] << np.uint64(16) | wide[3:] << np.uint64(24)
    run[starts] |= np.uint64(1 << 32)
    at = np.flatnonzero(data[:-3])
    return Tokens(np.searchsorted(starts, edges), word, (tx.mix(run[at]) >> shift).astype(np.int64),
                  np.searchsorted(at, starts))


def evidence(toxic: np.ndarray, clean: np.ndarray, base: float, prior: float = 4.0) -> np.ndarray:
    """Log of how much likelier a toxic label is given a bucket, shrunk towards none."""
    rate = (toxic + prior * base) / np.maximum(toxic + clean + prior, 1e-9)
    return np.log(np.maximum(rate, 1e-4) / base).astype(np.float32)


def cut_windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and length of all overlapping windows."""
    counts = np.diff(first)
    number = np.where(counts > 0, 1 + np.maximum(-(-(counts - WINDOW) // STRIDE), 0), 0)
    text = np.repeat(np.arange(len(counts)), number)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    begin = first[text] + turn * STRIDE
    return text, begin, np.minimum(first[text + 1] - begin, WINDOW)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def new_network(width: int, seed: int = 2) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    net = {}
    for way in "fb":
        net["x" + way] = rng.normal(0, 0.4, (width, 3 * HIDDEN))
        net["h" + way] = rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))
        net["b" + way] = np.zeros(3 * HIDDEN)
    net |= {"attend": rng.normal(0, 0.3, 2 * HIDDEN), "out": rng.normal(0, 0.3, 2 * HIDDEN), "bias": np.zeros(1)}
    return {k: v.astype(np.float32) for k, v in net.items()}


def _read(net, way: str, inputs: np.ndarray, mask: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states of one direction; ``inputs`` are steps x windows x features."""
    drive = inputs @ net["x" + way] + net["b" + way]
    gates, new = net["h" + way][:, :2 * HIDDEN], net["h" + way][:, 2 * HIDDEN:]
    state = np.zeros((inputs.shape[1], HIDDEN), np.float32)
    states = np.empty((len(inputs), *state.shape), np.float32)
    for t in range(len(inputs)) if way == "f" else range(len(inputs) - 1, -1, -1):
        gate = _sigmoid(drive[t, :, :2 * HIDDEN] + state @ gates)
        update, reset = gate[:, :HIDDEN] * mask[t], gate[:, HIDDEN:]
        fresh = np.tanh(drive[t, :, 2 * HIDDEN:] + (reset * state) @ new)
        if trace is not None:
            trace.append((t, state, gate[:, :HIDDEN], reset, fresh))
        state = state + update * (fresh - state)
        states[t] = state
    return states


def _read_back(net, way: str, inputs, mask, trace, slope, grads) -> None:
    """Gradients of one direction, from the slope of every state."""
    gates, new = net["h" + way][:, :2 * HIDDEN], net["h" + way][:, 2 * HIDDEN:]
    carry = np.zeros_like(slope[0])
    for t, before, update, reset, fresh in reversed(trace):
        carry = carry + slope[t]
        d_fresh = carry * update * mask[t] * (1 - fresh * fresh)
        d_update = carry * (fresh - before) * mask[t] * update * (1 - update)
        back = d_fresh @ new.T
        d_reset = back * before * reset * (1 - reset)
        d_gate = np.hstack([d_update, d_reset])
        drive = np.hstack([d_gate, d_fresh])
        grads["x" + way] += inputs[t].T @ drive
        grads["b" + way] += drive.sum(axis=0)
        grads["h" + way] += np.hstack([before.T @ d_gate, (reset * before).T @ d_fresh])
        carry = carry * (1 - update * mask[t]) + back * reset + d_gate @ gates.T


def forward(net, inputs: np.ndarray, lengths: np.ndarray, traces: dict | None = None):
    """Log-odds of each window, with what the way back needs."""
    mask = (np.arange(len(inputs))[:, None] < lengths).astype(np.float32)[:, :, None]
    states = np.concatenate([_read(net, way, inputs, mask, None if traces is None else traces.setdefault(way, []))
                             for way in "fb"], axis=2)
    pull = states @ net["attend"] - 1e9 * (1 - mask[:, :, 0])
    share = np.exp(pull - pull.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", share, states)
    return pooled @ net["out"] + net["bias"][0], (mask, states, share, pooled)


def gradients(net, inputs, lengths, target) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy of some windows and its slope for every weight."""
    traces: dict = {}
    odds, (mask, states, share, pooled) = forward(net, inputs, lengths, traces)
    chance = _sigmoid(odds)
    slope = (chance - target) / len(target)
    grads = {k: np.zeros_like(v) for k, v in net.items()}
    grads["out"], grads["bias"] = pooled.T @ slope, np.array([slope.sum()])
    to_pooled = slope[:, None] * net["out"]
    to_share = np.einsum("bh,tbh->tb", to_pooled, states)
    to_pull = share * (to_share - (share * to_share).sum(axis=0))
    grads["attend"] = np.einsum("tb,tbh->h", to_pull, states)
    to_states = share[:, :, None] * to_pooled + to_pull[:, :, None] * net["attend"]
    for way, part in zip("fb", np.split(to_states, 2, axis=2)):
        _read_back(net, way, inputs, mask, traces[way], part, grads)
    loss = -np.mean(target * np.log(chance + 1e-9) + (1 - target) * np.log(1 - chance + 1e-9))
    return float(loss), grads


def train(inputs, lengths, target, steps: int = 600, batch: int = 128, rate: float = 0.01, seed: int = 4):
    """A network fitted to labelled windows (steps x windows x features) with Adam."""
    net, rng = new_network(inputs.shape[2]), np.random.default_rng(seed)
    mean, power = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    for step in range(1, steps + 1):
        at = rng.integers(0, len(target), batch)
        _, grads = gradients(net, inputs[:, at], lengths[at], target[at])
        for k, slope in grads.items():
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            power[k] = 0.99 * power[k] + 0.01 * slope * slope
            net[k] -= (rate * mean[k] / (1 - 0.9**step) / (np.sqrt(power[k] / (1 - 0.99**step)) + 1e-7)
                       ).astype(np.float32)
    return net


def _gather(features: np.ndarray, begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    steps = np.arange(WINDOW)[:, None]
    return features[begin + np.minimum(steps, lengths - 1)]


def _learn(texts: list[str], labels: np.ndarray):
    """Evidence tables of words and character runs, and the trained network.

    While training, a text's own label is left out of the evidence for its words, or rare
    words would give the labels away. The two windows with the strongest evidence stand for a
    text. Windows of toxic texts with less evidence than clean ones show (their toxic words occur
    nowhere else) teach nothing and are left out.
    """
    def parts():  # cut anew for each pass, as tokens take more memory than their texts
        batch, done = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"]), 0
        for part in tx.slices(iter([batch])):
            tokens = tokenize(part.column("text"))
            label = labels[done:done + part.num_rows]
            done += part.num_rows
            of_word = np.repeat(np.arange(part.num_rows), np.diff(tokens.first))
            of_run = np.repeat(of_word, np.diff(np.append(tokens.cuts, len(tokens.run))))
            yield tokens, label, ((tokens.word, of_word), (tokens.run, of_run))

    seen = np.zeros((2, 2, 1 << BITS), np.float32)  # clean and toxic texts, by words and runs
    for _, label, inputs in parts():
        for k, (bucket, text) in enumerate(inputs):
            pairs = np.unique(text << BITS | bucket)
            for kind in (0, 1):
                own = pairs[label[pairs >> BITS] == kind] & ((1 << BITS) - 1)
                seen[kind, k] += np.bincount(own, minlength=1 << BITS)
    clean, toxic = seen
    base = min(max(float(labels.mean()), 0.01), 0.99)
    inputs, lengths, target, strength = [], [], [], []
    for tokens, label, sources in parts():
        text, begin, size = cut_windows(tokens.first)
        if not len(begin):
            continue
        features = tokens.features(*(evidence(toxic[k][b] - label[of], clean[k][b] - (1 - label[of]), base)
                                     for k, (b, of) in enumerate(sources)))
        best = np.maximum.reduceat(np.append(features[:, 0] + features[:, 1], 0),
                                   np.column_stack([begin, begin + size]).ravel())[::2]
        order = np.lexsort((-best, text))
        place = np.arange(len(order)) - np.searchsorted(text[order], text[order])
        top = order[place < 2]
        inputs.append(_gather(features, begin[top], size[top]))
        lengths.append(size[top])
        target.append(label[text[top]])
        strength.append(best[top])
    inputs, lengths = np.concatenate(inputs, axis=1), np.concatenate(lengths)
    target, strength = np.concatenate(target).astype(np.float32), np.concatenate(strength)
    usual = np.quantile(strength[target == 0], 0.95) if (target == 0).any() else -np.inf
    use = (target == 0) | (strength > usual)
    net = train(inputs[:, use], lengths[use], target[use])
    return evidence(toxic[0], clean[0], base), evidence(toxic[1], clean[1], base), net


def fit_toxicity(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", label_column: str = "toxic",
                 sample: int = SAMPLE):
    """A scorer of text columns, learned from ``sample`` of the labels (0 or 1) in ``labelled``."""
    def learn(batches):  # in a task, as the driver's memory is small
        rows = sorted((str(r[id_column]), r["text"], int(r["label"])) for batch in batches for r in batch.to_pylist())
        usable = [r for r in rows if len(tokenize(pa.array([r[1]])).word)]
        model = _learn([r[1] for r in usable], np.array([r[2] for r in usable])) if usable else None
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    rows = labelled_sample(docs, labelled, id_column, label_column, sample)
    learned = rows.repartition(1).mapInArrow(learn, "model binary").first()
    model = pickle.loads(learned.model) if learned else None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> np.ndarray:
        best = np.zeros(len(texts))
        if shared.value:
            word, run, net = shared.value
            tokens = tokenize(texts)
            features = tokens.features(word[tokens.word], run[tokens.run])
            text, begin, lengths = cut_windows(tokens.first)
            for k in range(0, len(text), 1024):
                at = slice(k, k + 1024)
                odds, _ = forward(net, _gather(features, begin[at], lengths[at]), lengths[at])
                np.maximum.at(best, text[at], _sigmoid(odds))
        return best
    return score


def score_toxicity(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", label_column: str = "toxic",
                   sample: int = SAMPLE) -> DataFrame:
    """``score`` of every document, by its id: 0 to 1, higher where label 1 is likelier.

    ``labelled`` holds ids and labels to learn from. Null and empty texts, and those without a
    letter or digit, score 0, as does every text if nothing is labelled. Repeated rows each get
    their row; other columns are ignored.
    """
    score = fit_toxicity(docs, labelled, id_column, label_column, sample)

    def run(batches):
        for part in tx.slices(batches):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score(part.column("text")))],
                                             [part.schema.names[0], "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInArrow(run, f"`{id_column}` {kind}, score double")


def drop_toxic(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with all their columns."""
    score = fit_toxicity(docs, labelled, id_column)

    def run(batches):
        for part in tx.slices(batches):
            yield part.filter(pa.array(score(part.column("text")) < limit))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of the four fifths that are not held out."""
    docs, held_out = read(spark, root, "documents"), fold("doc_id", 5) == 0
    scored = score_toxicity(docs, read(spark, root, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (scored.score >= 0.5).cast("int").alias("predicted"))
