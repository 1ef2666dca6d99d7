"""Language identification by sparse multinomial logistic regression on character n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import ngrams
from .tables import fold, labelled_sample, read

UNKNOWN = "und"
BITS = 12
#: Labelled documents that the weights are fitted on, and how many of each language come first.
SAMPLE, RESERVE = 4000, 50


def softmax(logits: np.ndarray) -> np.ndarray:
    rises = np.exp(logits - logits.max(axis=1, keepdims=True))
    return rises / rises.sum(axis=1, keepdims=True)


def fit_ftrl(rows: np.ndarray, target: np.ndarray, classes: int, epochs: int = 6, batch: int = 32, rate: float = 0.5,
             smooth: float = 1.0, lasso: float = 0.01, ridge: float = 0.01, seed: int = 3) -> np.ndarray:
    """Weights of each n-gram and class, by follow-the-regularised-leader.

    Each step follows the leader of all gradients so far under elastic-net penalties, so
    weights that never gather more gradient than ``lasso`` stay exactly zero.
    """
    pull = np.zeros((rows.shape[1], classes), np.float32)
    power = np.zeros_like(pull)

    def leader():
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - lasso, 0)
        return -shrunk / ((smooth + np.sqrt(power)) / rate + ridge)

    rng, hot = np.random.default_rng(seed), np.eye(classes, dtype=np.float32)[target]
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for begin in range(0, len(order), batch):
            at, weights = order[begin:begin + batch], leader()
            slope = rows[at].T @ (softmax(rows[at] @ weights) - hot[at])
            more = power + slope * slope
            pull += slope - (np.sqrt(more) - np.sqrt(power)) / rate * weights
            power = more
    return leader()


def calibrate(logits: np.ndarray, target: np.ndarray) -> float:
    """The temperature under which held-back labels are likeliest."""
    def loss(temperature):
        return -np.log(softmax(logits / temperature)[np.arange(len(target)), target] + 1e-12).mean()
    return float(min(np.geomspace(0.02, 5, 60), key=loss)) if len(target) else 1.0


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def identify_languages(docs: DataFrame, learn: DataFrame, id_column: str = "doc_id", label_column: str = "lang",
                       sample: int = SAMPLE) -> DataFrame:
    """``lang_pred`` and its probability ``score`` of every document, by its id.

    ``learn`` holds the texts and labels to learn from: n-gram frequencies come from all of
    them, weights from ``sample`` labelled ones spread over the table. A fifth of those sets
    the temperature. A text that is null or has no letter is ``und`` with score 0, as is every
    text if nothing is labelled. Repeated rows each get their row; other columns are ignored.
    """
    count = ngrams.characters(bits=BITS)
    idf = ngrams.inverse_frequencies(learn, count, 1 << BITS)
    rows = sorted(labelled_sample(learn, learn.select(id_column, label_column), id_column, label_column, sample,
                                  RESERVE).collect(), key=lambda r: str(r[0]))
    names = sorted({r.label for r in rows})
    model = None
    if names:
        features = ngrams.weigh_all([r.text for r in rows], count, idf)
        target = np.array([names.index(r.label) for r in rows])
        back = np.arange(len(rows)) % 5 == 4
        weights = fit_ftrl(features[~back], target[~back], len(names))
        model = weights / calibrate(features[back] @ weights, target[back])
    shared = docs.sparkSession.sparkContext.broadcast((model, idf, names))

    def predict(batches):
        weights, idf, names = shared.value
        for part in ngrams.blocks(batches):
            known = np.array([bool(names) and _has_letter(t) for t in part.column("text").to_pylist()], bool)
            label, score = np.full(part.num_rows, UNKNOWN, object), np.zeros(part.num_rows)
            if known.any():
                odds = softmax(ngrams.weigh(count(part.column("text").filter(pa.array(known))), idf) @ weights)
                label[known] = np.array(names, object)[odds.argmax(axis=1)]
                score[known] = odds.max(axis=1)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(label, pa.string()), pa.array(score)],
                                             [part.schema.names[0], "lang_pred", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInArrow(predict, f"`{id_column}` {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the three quarters that are not held out."""
    docs = read(spark, root, "documents")
    held_out = fold("doc_id", 4) == 2
    return (identify_languages(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"))
