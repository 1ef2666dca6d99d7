"""Document quality by the votes of labelled neighbours in a latent space."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from . import ngrams
from .tables import fold, labelled_sample, read

BITS = 11
#: Labelled documents that vote, and the size of the latent vectors; both bound what is broadcast.
SAMPLE = 4000
DIMENSIONS = 32
NEIGHBOURS = 15


def latent_axes(rows: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The directions in which TF-IDF rows vary most, from their truncated singular vectors."""
    _, axes = np.linalg.eigh(rows.T @ rows)
    return np.ascontiguousarray(axes[:, ::-1][:, :dimensions])


def _unit(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)


def vote(vectors: np.ndarray, voters: np.ndarray, labels: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """The mean label of each vector's nearest voters, weighted by how similar they are.

    Similarities to all voters are computed. Without any similar voter the mean of all
    labels decides.
    """
    if not len(voters):
        return np.full(len(vectors), 0.5)
    near = vectors @ voters.T
    k = min(neighbours, len(voters))
    best = np.argpartition(near, len(voters) - k, axis=1)[:, len(voters) - k:]
    close = np.take_along_axis(near, best, axis=1).astype(np.float64)
    weight = np.maximum(close, 0) / (1.01 - np.minimum(close, 1))
    total = weight.sum(axis=1)
    return np.where(total > 0, (weight * labels[best]).sum(axis=1) / np.where(total > 0, total, 1), labels.mean())


def score_quality(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", label_column: str = "quality",
                  sample: int = SAMPLE) -> DataFrame:
    """``score`` of every document, by its id: 0 to 1, higher where label 1 is likelier.

    ``labelled`` holds ids and labels (0 or 1) to learn from, of which ``sample`` vote. What is
    compared are runs of byte classes, so that style counts and not subject or language. Null
    and empty texts get the mean label, and 0.5 if there are no labels. Repeated rows each get
    their row; other columns are ignored.
    """
    count = ngrams.shapes(bits=BITS)
    idf = ngrams.inverse_frequencies(docs, count, 1 << BITS)
    rows = sorted(labelled_sample(docs, labelled, id_column, label_column, sample).collect(), key=lambda r: str(r[0]))
    features = ngrams.weigh_all([r.text for r in rows], count, idf)
    axes = latent_axes(features)
    shared = docs.sparkSession.sparkContext.broadcast(
        (idf, axes, _unit(features @ axes), np.array([float(r.label) for r in rows])))

    def run(batches):
        idf, axes, voters, labels = shared.value
        for part in ngrams.blocks(batches):
            vectors = _unit(ngrams.weigh(count(part.column("text")), idf) @ axes)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(vote(vectors, voters, labels))],
                                             [part.schema.names[0], "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInArrow(run, f"`{id_column}` {kind}, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels of the four fifths that are not held out."""
    held_out = fold("doc_id", 5) == 0
    scored = score_quality(read(spark, root, "documents"), read(spark, root, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (scored.score >= 0.3).cast("int").alias("predicted"))
