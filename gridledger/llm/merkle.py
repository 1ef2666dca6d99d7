"""A Merkle manifest of a dataset: one digest that vouches for every row, and a short proof for each.

The leaves of a source are hashed three at a time until one node is left. Builders each take an
aligned span of 2,187 leaves and append its nodes to a log in the order in which they are complete,
children before parents. Where a node stands in such a log follows from the sizes of the subtrees
before it, so a proof reads its siblings from the log by position. The spans' last nodes are the
leaves of the next layer, and the sources' last nodes those of a tree over all sources.

No task holds more than one span, however many rows a source has.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.operators.relational import assign_sequential_ids
from gridledger.session import materialize

from .tables import read

ARITY = 3
#: Levels of a span, which holds ``ARITY ** SPAN_LEVELS`` leaves.
SPAN_LEVELS = 7
STEPS = "array<struct<before: string, after: string>>"


def levels(leaves: int, span: int = 0, most: int = SPAN_LEVELS) -> int:
    """Levels above the leaves of a span. Only one that is alone in its tree has fewer than ``most``."""
    return most if span else next(k for k in range(most + 1) if leaves <= ARITY ** k)


def append_nodes(leaves: list[str], height: int) -> list[str]:
    """The log of a span: all nodes, in the order in which they are complete."""
    log, waiting = [], [[] for _ in range(height + 1)]

    def close(level: int) -> None:
        node = sha256("".join(waiting[level]).encode()).hexdigest()
        waiting[level].clear()
        waiting[level + 1].append(node)
        log.append(node)

    for leaf in leaves:
        log.append(leaf)
        waiting[0].append(leaf)
        level = 0
        while level < height and len(waiting[level]) == ARITY:
            close(level)
            level += 1
    for level in range(height):
        if waiting[level]:
            close(level)
    return log


@lru_cache(1 << 16)
def position(level: int, index: int, leaves: int, height: int) -> int:
    """Where the log of a span of ``leaves`` has node ``index`` of a level.

    Once m leaves are in, the log holds m // 3**k nodes of each level k. A full node follows its
    last leaf after those below it; nodes with fewer leaves are appended at the end, lowest first.
    """
    last = (index + 1) * ARITY ** level - 1
    if last < leaves:
        return sum(last // ARITY ** k for k in range(height + 1)) + level
    return (sum(leaves // ARITY ** k for k in range(height + 1))
            + sum(leaves % ARITY ** k > 0 for k in range(1, level)))


def siblings(log: list[str], index: int, leaves: int, height: int) -> list[tuple[str, str]]:
    """For each level, the digests before and after the node on the way up from leaf ``index``."""
    found, width = [], leaves
    for level in range(height):
        first = index - index % ARITY
        around = [log[position(level, k, leaves, height)] for k in range(first, min(first + ARITY, width)) if k != index]
        found.append(("".join(around[:index - first]), "".join(around[index - first:])))
        index, width = index // ARITY, -(-width // ARITY)
    return found


def _append(span_levels: int):
    """The log of each span, from leaves in order."""
    def log(tree, span, leaves):
        return pa.RecordBatch.from_arrays(
            [pa.array([tree]), pa.array([span]), pa.array([len(leaves)]),
             pa.array([append_nodes(leaves, levels(len(leaves), span, span_levels))])],
            ["tree", "span", "leaves", "log"])

    def run(batches):
        key, leaves = None, []
        for batch in batches:
            for *this, digest in zip(*(batch.column(c).to_pylist() for c in ("tree", "span", "digest"))):
                if this != key:
                    if leaves:
                        yield log(*key, leaves)
                    key, leaves = this, []
                leaves.append(digest)
        if leaves:
            yield log(*key, leaves)
    return run


def build_logs(leaves: DataFrame, span_levels: int = SPAN_LEVELS) -> list[DataFrame]:
    """The logs of all trees, one table per layer of spans, from ``tree``, ``place`` and ``digest``."""
    layers = []
    while not layers or not layers[-1].where("span > 0").isEmpty():
        if layers:
            leaves = layers[-1].select("tree", F.col("span").alias("place"), F.element_at("log", -1).alias("digest"))
        layers.append(materialize(
            leaves.select("tree", F.expr(f"place div {ARITY ** span_levels}").alias("span"), "place", "digest")
            .repartition("tree", "span").sortWithinPartitions("tree", "span", "place")
            .mapInArrow(_append(span_levels), "tree string, span long, leaves long, log array<string>")))
    return layers


def _read_proofs(span_levels: int):
    """Steps of each leaf: its siblings in its span's log, then the span's own steps."""
    steps_type = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))

    def run(batches):
        for batch in batches:
            keep, steps, tops = [], [], []
            heads = zip(*(batch.column(c) for c in ("log", "above", "top")))
            for row, (leaves, span, place, head) in enumerate(zip(
                    *(batch.column(c).to_pylist() for c in ("leaves", "span", "place")), heads)):
                if leaves is not None:  # a span's log comes before its leaves
                    log, above, top = (x.as_py() for x in head)
                    above = [(s["before"], s["after"]) for s in above]
                    shape = leaves, levels(leaves, span, span_levels)
                else:
                    keep.append(row)
                    steps.append(siblings(log, place % ARITY ** span_levels, *shape) + above)
                    tops.append(top)
            chosen = batch.take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [chosen.column("tree"), chosen.column("place"), chosen.column("row"), pa.array(steps, steps_type),
                 pa.array(tops, pa.string())], ["tree", "place", "row", "steps", "top"])
    return run


def read_proofs(leaves: DataFrame, layers: list[DataFrame], above: DataFrame,
                span_levels: int = SPAN_LEVELS) -> DataFrame:
    """``tree``, ``place``, ``row``, the proof ``steps`` and the tree's last node ``top`` of every leaf.

    ``above`` has the steps of each ``tree`` that lead on from its last node.
    """
    tops = layers[-1].select("tree", F.element_at("log", -1).alias("top"))
    above = above.join(tops, "tree").withColumn("place", F.lit(0).cast("long"))
    for depth in reversed(range(len(layers))):
        members = leaves if depth == 0 else layers[depth - 1].select("tree", F.col("span").alias("place"),
                                                                    F.lit(None).cast("int").alias("row"))
        heads = (layers[depth].join(above.select("tree", F.col("place").alias("span"), F.col("steps").alias("above"), "top"),
                                    ["tree", "span"]))
        rows = (members.select("tree", F.expr(f"place div {ARITY ** span_levels}").alias("span"), "place", "row")
                .unionByName(heads, allowMissingColumns=True))
        kind = members.schema["row"].dataType.simpleString()
        above = (rows.repartition("tree", "span").sortWithinPartitions("tree", "span", F.col("place").asc_nulls_first())
                 .mapInArrow(_read_proofs(span_levels), f"tree string, place long, row {kind}, steps {STEPS}, top string"))
    return above


def _field(column: str) -> Column:
    """A value as text with its length before it, so that no two rows write the same."""
    text = F.col(column).cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def leaf_digest(columns: list[str]) -> Column:
    return F.sha2(F.concat(*map(_field, columns)), 256)


def fold(leaf: str, steps: str) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, F.col(leaf),
                       lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(steps: str) -> Column:
    """One digest of all siblings of a proof."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def build_manifest(rows: DataFrame, digest: str = "leaf", source: str = "source", order: str = "doc_id",
                   span_levels: int = SPAN_LEVELS) -> DataFrame:
    """``rows`` with the ``subroot`` of their source, the dataset's ``root`` and the ``steps`` of their proof.

    The leaves of a source stand by ``order``, null first, and then by digest; sources stand by
    name, null first. Repeated rows each have a leaf. An empty table gives an empty result.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tree = F.coalesce(F.concat(F.lit("="), source), F.lit(""))  # a null source comes before all others
    placed = materialize(assign_sequential_ids(
        rows.select(F.struct(tree.alias("tree"), order, digest).alias("by"), F.struct(*rows.columns).alias("row")),
        "by", out="place", buckets=tasks).select("by.tree", "place", "row"))
    starts = placed.groupBy("tree").agg(F.min("place").alias("start"))
    leaves = placed.join(starts, "tree").withColumn("place", F.col("place") - F.col("start")).drop("start")

    sources = build_logs(leaves.select("tree", "place", F.col(f"row.`{digest}`").alias("digest")), span_levels)
    tops = materialize(assign_sequential_ids(
        sources[-1].select(F.col("tree").alias("row"), F.element_at("log", -1).alias("digest")), "row", out="place",
        buckets=tasks).withColumn("tree", F.lit("")))
    whole = build_logs(tops.select("tree", "place", "digest"), span_levels)
    root = whole[-1].select(F.element_at("log", -1)).first()
    none = whole[-1].select("tree", F.lit([]).cast(STEPS).alias("steps"))
    to_root = materialize(read_proofs(tops.select("tree", "place", "row"), whole, none, span_levels))
    return (read_proofs(leaves, sources, to_root.select(F.col("row").alias("tree"), "steps"), span_levels)
            .select("row.*", F.col("top").alias("subroot"), F.lit(root[0] if root else None).cast("string").alias("root"),
                    "steps"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Proof of every document, and whether it still leads to the root.

    As a drill, half of the documents, chosen by a checksum of their id, lose their line feeds before
    they are checked. Those that had any no longer lead to the root.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = read(spark, root, "documents").select(*columns)
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.lit(False))
    leaves = docs.select("doc_id", "source", leaf_digest(columns).alias("leaf"),
                         F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")).alias("text"),
                         "lang", "n_chars").withColumn("seen", leaf_digest(columns)).drop("text", "lang", "n_chars")
    return (build_manifest(leaves).withColumn("folded_root", fold("seen", "steps"))
            .select("doc_id", "leaf", "subroot", "root", proof_digest("steps").alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
