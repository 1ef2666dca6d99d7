"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Rotations that make balanced binary codes are learned on a bounded sample of vectors, each
from its own random start. Every code is cut into short substrings, and vectors that agree in
any substring meet in a bucket, where the original vectors are compared in double precision.

Two vectors at cosine 0.98 differ in about 6 % of their bits, so they agree in a 16-bit
substring with chance 0.35; with 32 substrings they miss each other once in a million times.
A pair that meets in several buckets counts in the first one only, which each bucket can tell
from the codes. So no pairs are written: buckets give link counts and spanning links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.session import materialize

from .components import connect
from .tables import read

ROTATIONS = 8
BITS = 64
PIECE = 16
#: Vectors compared at once; larger buckets are compared block by block.
BLOCK = 256
#: Vectors that the rotations are learned on.
SAMPLE = 4000


def learn_rotations(sample: np.ndarray, rotations: int = ROTATIONS, steps: int = 30,
                    seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The sample's centre, and for each rotation a projection to code bits, side by side.

    Alternates between the nearest binary codes and the rotation that fits them best.
    """
    rng = np.random.default_rng(seed)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centre = unit.mean(axis=0)
    _, axes = np.linalg.eigh((unit - centre).T @ (unit - centre))
    axes = axes[:, ::-1][:, :BITS]
    bits = axes.shape[1]
    flat = (unit - centre) @ axes
    found = []
    for _ in range(rotations):
        turn = np.linalg.qr(rng.normal(size=(bits, bits)))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(flat.T @ np.sign(flat @ turn))
            turn = left @ right
        found.append(axes @ turn)
    return centre, np.hstack(found)


def _matrix(column: pa.Array, wide: int | None = None) -> np.ndarray:
    """Rows of a list column as doubles; with ``wide``, padded or cut to that many values."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = column.value_lengths().to_numpy()
    if wide is None or (sizes == wide).all():
        return flat.reshape(len(column), -1)
    out, begin = np.zeros((len(column), wide)), np.concatenate([[0], np.cumsum(sizes)])
    for k, size in enumerate(np.minimum(sizes, wide)):
        out[k, :size] = flat[begin[k]:begin[k] + size]
    return out


def _encode(model):
    """Add the code substrings of each vector."""
    def run(batches):
        centre, turns = model.value
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("vector"), len(centre))
            norms = np.linalg.norm(vectors, axis=1, keepdims=True)
            on = (vectors / np.where(norms > 0, norms, 1) - centre) @ turns > 0
            step = min(PIECE, on.shape[1])
            pieces = [on[:, k:k + step] @ (1 << np.arange(min(step, on.shape[1] - k)))
                      for k in range(0, on.shape[1], step)]
            codes = np.column_stack(pieces).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(codes), pa.list_(pa.int32()))], [*batch.schema.names, "codes"])
    return run


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rows of one cell at a time, from rows sorted by ``cell``."""
    wait: list[pa.RecordBatch] = []
    for batch in batches:
        cell = batch.column("cell").to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(cell)) + 1, [len(cell)]])
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if a == b:
                continue
            if wait and wait[-1].column("cell")[0].as_py() != cell[a]:
                yield pa.Table.from_batches(wait).combine_chunks().to_batches()[0]
                wait = []
            wait.append(batch.slice(a, b - a))
    if wait:
        yield pa.Table.from_batches(wait).combine_chunks().to_batches()[0]


def _compare(cosine: float):
    """Per cell: how many vectors each one is linked with (``b`` null), and links that span them."""
    def run(batches):
        for cell in _cells(batches):
            if cell.num_rows < 2:
                continue
            vectors, codes = _matrix(cell.column("vector")), _matrix(cell.column("codes")).astype(np.int32)
            part, copies = cell.column("part").to_numpy(), cell.column("copies").to_numpy()
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            near = np.triu(vectors @ vectors.T >= cosine, 1)
            if part.min() != part.max():
                near &= part[:, None] != part[None, :]
            a, b = np.nonzero(near)
            if not len(a):
                continue
            table = cell.column("table")[0].as_py()
            first = ~(codes[a, :table] == codes[b, :table]).any(axis=1)
            count = (np.bincount(a[first], copies[b[first]], cell.num_rows)
                     + np.bincount(b[first], copies[a[first]], cell.num_rows)).astype(np.int64)
            spans, root = [], np.arange(cell.num_rows)
            for x, y in zip(a.tolist(), b.tolist()):
                if root[x] != root[y]:
                    spans.append((x, y))
                    root[root == root[y]] = root[x]
            some = np.flatnonzero(count)
            keys = cell.column("key")
            ends = [keys.take(pa.array([s[k] for s in spans], pa.int64())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([keys.take(pa.array(some)), ends[0]]),
                 pa.concat_arrays([pa.nulls(len(some), keys.type), ends[1]]),
                 pa.array([*count[some].tolist(), *[0] * len(spans)], pa.int64())], ["a", "b", "n"])
    return run


def _usable(vector: Column) -> Column:
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_links(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 group_column: str = "label", cosine: float = 0.98) -> DataFrame:
    """``n_links``, ``component_id`` and ``kept`` of every vector, by its id.

    Only vectors of one group and one length are compared. Null, zero and non-finite vectors,
    those with null components and those without a group link with nothing. Equal vectors are
    one until the end and count as links of each other, also when a row repeats. Other columns
    are ignored, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    group, vector = F.col(group_column), F.col(vector_column)
    key = F.concat_ws("-", F.hex(F.xxhash64(group, vector)), F.hex(F.xxhash64(vector, F.lit(1), group)))
    rows = vectors.select(F.col(id_column).alias("id"), group.alias("label"), vector.alias("vector"),
                          F.when(group.isNotNull() & _usable(vector), key).alias("key"))
    single = rows.where("key is not null").groupBy("key").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector"))
    sample = [r.vector for r in single.orderBy(F.xxhash64("key")).limit(SAMPLE).select("vector").collect()]
    wide = max(map(len, sample), key=[len(x) for x in sample].count) if sample else 1
    sample = [x for x in sample if len(x) == wide] or [[1.0]]
    model = spark.sparkContext.broadcast(learn_rotations(np.array(sample, np.float64)))
    kind = vectors.schema[vector_column].dataType.simpleString()
    single = materialize(single.select("key", "id", "copies", "vector", F.xxhash64("label", F.size("vector")).alias("group"))
                         .mapInArrow(_encode(model), f"key string, id {vectors.schema[id_column].dataType.simpleString()}, "
                                     f"copies long, vector {kind}, group long, codes array<int>"))

    pieces = single.select("key", F.posexplode("codes").alias("table", "code"), "group").select(
        "key", "table", F.xxhash64("group", "table", "code").alias("bucket"))
    full = pieces.groupBy(F.col("bucket").alias("of")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    members = (pieces.join(full, F.col("bucket") == F.col("of"))
               .withColumn("part", F.pmod(F.xxhash64("key", "bucket"), blocks))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
               .select("key", "table", "part", F.xxhash64("bucket", F.least("part", "other"),
                                                          F.greatest("part", "other")).alias("cell")))
    found = materialize(members.join(single.select("key", "copies", "vector", "codes"), "key")
                        .repartition("cell").sortWithinPartitions("cell")
                        .mapInArrow(_compare(cosine), "a string, b string, n long"))
    counts = found.where("b is null").groupBy(F.col("a").alias("counted")).agg(F.sum("n").alias("n"))
    roots = connect(found.where("b is not null"))
    groups = (single.select("key", "id", "copies").join(roots, F.col("key") == F.col("node"), "left")
              .withColumn("root", F.coalesce("root", "key")))
    lowest = groups.groupBy(F.col("root").alias("top")).agg(F.min("id").alias("lowest"))
    known = (groups.join(lowest, F.col("root") == F.col("top")).join(counts, F.col("key") == F.col("counted"), "left")
             .select(F.col("key").alias("_key"), "lowest",
                     (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    component = F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("lowest"))
    return (rows.select("id", "key").join(known, F.col("key") == F.col("_key"), "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings of one label at cosine 0.98 or more."""
    return vector_links(read(spark, root, "embeddings"))
