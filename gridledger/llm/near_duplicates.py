"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word shingles. Each of ``TREES`` trees branches them by the shingle
that is smallest under the tree's own hash: two sets of similarity J take the same branch
with chance J, so at 0.8 all trees miss a pair 3 times in a million. Nodes with few documents
are compared exhaustively on full sets. Large ones are compared in blocks, which joins groups
of copies at once. Members of large nodes that still hold several groups

* branch again, by ``BRANCHES`` of their smallest shingles, chosen among those that few members
  have, so that every new node is small;
* are compared with the node's ``PIVOTS`` most central members, those with the most shingles
  that many others have too. That joins most texts that are similar only in what they all share.

Whoever may still miss a partner in a large node is then compared with all members of other
groups there, tile against tile, so no node is too large for a pair to be found.

What keeps it small at scale:

* Documents with equal sets are one vertex, so exact copies never meet in a node.
* A vertex takes part only if others share ``COMPANY`` or more of its ``HASHES`` smallest
  shingles. A pair at similarity 0.8 fails that test 3 times in a million.
* Two trees go first and join nearly all groups. Later trees only look at nodes that hold
  more than one group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.session import materialize

from . import text as tx
from .components import connect
from .tables import read

HASHES = 16
COMPANY = 5
TREES = 8
#: Documents compared with one another at once; a bound on work and memory, not on partners.
BLOCK = 48
#: Smallest shingles of each member of a large node, from which new branches and pivots are chosen.
SAMPLE = 64
BRANCHES = 16
PIVOTS = 8
#: Members of a large node in one tile; a task compares two tiles at once.
TILE = 512


def shingle_sets(texts: pa.Array, gram: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted. Fewer words than ``gram`` make one shingle."""
    words = tx.find_words(texts, tx.FOLD)
    hashes, counts = words.hashes(), words.counts()
    begin = words.first[:-1]
    short = (counts > 0) & (counts < gram)
    all_at = np.arange(len(hashes))
    runs = tx.span_hashes(hashes, all_at, np.minimum(all_at + gram, len(hashes)))
    whole = tx.span_hashes(hashes, begin[short], begin[short] + counts[short])
    sets = [np.unique(runs[a:a + max(n - gram + 1, 0)]) for a, n in zip(begin.tolist(), counts.tolist())]
    for k, h in zip(np.flatnonzero(short).tolist(), whole):
        sets[k] = np.array([h], np.uint64)
    return sets


def _key(shingles: np.ndarray) -> bytes:
    """128 bits that stand for a whole set."""
    return np.array([shingles.sum(), tx.mix(shingles, 11).sum(), len(shingles)], np.uint64)[:2].tobytes()


def _describe(gram: int):
    """Size, set key and the smallest hash per tree of each document."""
    def run(batches):
        for part in tx.slices(batches):
            sets = shingle_sets(part.column("text"), gram)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            lowest = np.zeros((len(sets), HASHES), np.int64)
            if len(full):
                joined = np.concatenate([sets[k] for k in full])
                cuts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                for tree in range(HASHES):
                    lowest[full, tree] = np.minimum.reduceat(tx.mix(joined, 100 + tree), cuts).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(sizes, pa.int64()),
                 pa.array([_key(s) if len(s) else None for s in sets], pa.binary()),
                 pa.array(list(lowest), pa.list_(pa.int64()))],
                [*part.schema.names[:2], "n_shingles", "set_key", "lowest"])
    return run


def link_block(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set, the first set it is joined to by links of ``percent`` similarity or more."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    values, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    shared = counts[inverse] > 1
    column = np.cumsum(counts > 1)[inverse[shared]] - 1
    owner, both = owner[shared], np.zeros((n, n), np.float64)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    wide = 1 << 14
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, wide):
        a, b = np.searchsorted(column, (low, low + wide))
        has = np.zeros((n, wide), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        both += has @ has.T
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    root = list(range(n))
    for start in range(n):
        if root[start] == start:
            wait = [start]
            while wait:
                for other in np.flatnonzero(linked[wait.pop()]).tolist():
                    if other > start and root[other] == other:
                        root[other] = start
                        wait.append(other)
    return root


def _by_block(batches, columns: list[str]):
    """The rows of one block at a time, from rows sorted by ``block``."""
    block, rows = None, []
    for batch in batches:
        for row in zip(batch.column("block").to_pylist(), *(batch.column(c).to_pylist() for c in columns)):
            if row[0] != block:
                if len(rows) > 1:
                    yield block, rows
                block, rows = row[0], []
            if not rows or row[1] != rows[-1][0]:
                rows.append(row[1:])
    if len(rows) > 1:
        yield block, rows


def _promising(batches):
    """Members of each block that share branches in enough trees with a member of another group."""
    for block, rows in _by_block(batches, ["set_key", "root", "lowest"]):
        keys, roots, lowest = zip(*rows)
        lowest, group = np.array(lowest), np.unique(np.array(roots, object), return_inverse=True)[1]
        shared = np.zeros((len(keys), len(keys)), np.int8)
        for low in lowest.T:
            shared += low[:, None] == low[None, :]
        stay = np.flatnonzero(((group[:, None] != group[None, :]) & (shared >= COMPANY)).any(axis=1))
        if len(stay):
            yield pa.RecordBatch.from_arrays(
                [pa.array([keys[k] for k in stay], pa.binary()), pa.array([block] * len(stay), pa.int64())],
                ["set_key", "block"])


def _compare(gram: int, percent: int):
    """Links within blocks, on the full sets."""
    def run(batches):
        for _, rows in _by_block(batches, ["set_key", "text"]):
            keys, texts = zip(*rows)
            root = link_block(shingle_sets(pa.array(texts, pa.large_string()), gram), percent)
            pairs = [(keys[k], keys[r]) for k, r in enumerate(root) if k != r]
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.binary()) for k in (0, 1)],
                                                 ["a", "b"])
    return run


def _mixed(members: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Members of nodes that hold more than one group, with the node's size and first member."""
    if roots is None:
        members = members.withColumn("root", F.col("set_key"))
    else:
        members = (members.join(roots.withColumnRenamed("root", "known"), F.col("set_key") == F.col("node"), "left")
                   .withColumn("root", F.coalesce("known", "set_key")).drop("node", "known"))
    nodes = (members.groupBy(F.col("path").alias("of"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("set_key").alias("first"),
                  F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low <> high").select("of", "n", "first"))
    return members.join(nodes, F.col("path") == F.col("of")).drop("of")


def _blocks(mixed: DataFrame, pivot: Column, pivots: int = 1) -> DataFrame:
    """Deal each node's members into blocks of about ``BLOCK``, all of which hold the node's pivots."""
    number = F.when(F.col("n") <= BLOCK, 1).otherwise(F.ceil(F.col("n") / (BLOCK - pivots))).cast("long")
    part = (F.when(pivot, F.sequence(F.lit(0).cast("long"), number - 1))
            .otherwise(F.array(F.pmod(F.xxhash64("set_key", "path"), number))))
    return (mixed.select("set_key", "root", "lowest", "path", F.explode(part).alias("part"))
            .select("set_key", "root", "lowest", F.xxhash64("path", "part").alias("block")))


def _unmet(large: DataFrame) -> DataFrame:
    """Members of large nodes, in those nodes where they must meet a partner they have not met yet.

    Such partners share ``COMPANY`` nodes or more, all of them large. So they share one even if
    each member leaves its ``COMPANY`` - 1 largest nodes, and members of fewer nodes have none."""
    nodes = F.sort_array(F.collect_list(F.struct("n", "path")))
    return (large.groupBy("set_key").agg(F.first("lowest").alias("lowest"), nodes.alias("nodes"))
            .where(F.size("nodes") >= COMPANY)
            .select("set_key", "lowest", F.explode(F.slice("nodes", F.lit(1), F.size("nodes") - (COMPANY - 1))).alias("node"))
            .select("set_key", "lowest", "node.path"))


def _tiles(mixed: DataFrame) -> DataFrame:
    """Deal each node's members into tiles, and pair the tiles so that any two members of different
    groups meet in a block. Large groups have tiles of their own, which are not paired with each other.
    The small ones share as few as hold them, since every member of a large group meets each of these."""
    held = mixed.groupBy(F.col("path").alias("of"), F.col("root").alias("group")).agg(F.count(F.lit(1)).alias("held"))
    small = held.where(F.col("held") <= TILE).groupBy(F.col("of").alias("node")).agg(F.sum("held").alias("others"))
    tile = (F.when(F.col("held") > TILE, F.xxhash64("root", F.pmod(F.xxhash64("set_key"), F.ceil(F.col("held") / TILE))))
            .otherwise(F.pmod(F.xxhash64("root"), F.ceil(F.col("others") / TILE))))
    dealt = materialize(mixed.join(held, (F.col("path") == F.col("of")) & (F.col("root") == F.col("group")))
                        .join(small, F.col("path") == F.col("node"), "left")
                        .select("set_key", "root", "lowest", "path", tile.alias("tile")))
    tiles = dealt.groupBy("path", "tile").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    one, two = tiles.alias("one"), tiles.alias("two")
    one_group = (F.col("one.low") == F.col("two.high")) & (F.col("one.high") == F.col("two.low"))
    pairs = (one.join(two, (F.col("one.path") == F.col("two.path")) & (F.col("one.tile") <= F.col("two.tile")) & ~one_group)
             .select(F.col("one.path").alias("of"), F.xxhash64("one.path", "one.tile", "two.tile").alias("block"),
                     F.explode(F.array_distinct(F.array("one.tile", "two.tile"))).alias("part")))
    return (dealt.join(pairs, (F.col("path") == F.col("of")) & (F.col("tile") == F.col("part")))
            .select("set_key", "root", "lowest", "block"))


def _sample(gram: int):
    """The ``SAMPLE`` smallest shingles of each text, under one hash for all."""
    def run(batches):
        for part in tx.slices(batches):
            lowest = [np.sort(tx.mix(s, 7))[:SAMPLE].view(np.int64) for s in shingle_sets(part.column("text"), gram)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(lowest, pa.list_(pa.int64()))], ["set_key", "lowest", "sample"])
    return run


def _holders(batches):
    """Who has each sampled shingle, among the members of a batch. Where more than a block has it, only
    their number is told, so large groups of copies send little on."""
    for batch in batches:
        sample, keys = batch.column("sample"), batch.column("set_key")
        shingles = sample.flatten().to_numpy()
        row = np.repeat(np.arange(len(keys)), sample.value_lengths().to_numpy())
        order = np.argsort(shingles, kind="stable")
        found, n = np.unique(shingles, return_counts=True)
        few = n <= BLOCK
        edges = np.concatenate([[0], np.cumsum(np.where(few, n, 0))]).astype(np.int32)
        holders = pa.ListArray.from_arrays(pa.array(edges), keys.take(pa.array(row[order][np.repeat(few, n)])))
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n), holders], ["shingle", "n", "holders"])


def _sampled(texts: DataFrame, gram: int) -> DataFrame:
    """``common``, the number of sampled shingles that many have, and the new ``branches`` of each text."""
    sampled = materialize(texts.select("set_key", "lowest", "text").mapInArrow(
        _sample(gram), "set_key binary, lowest array<long>, sample array<long>"))
    held = materialize(sampled.select("set_key", "sample").mapInArrow(
        _holders, "shingle long, n long, holders array<binary>"))
    rare = held.groupBy(F.col("shingle").alias("of")).agg(F.sum("n").alias("all")).where(F.col("all") <= BLOCK)
    shared = F.when(F.col("all") > 1, F.col("shingle"))
    chosen = (held.join(rare, F.col("shingle") == F.col("of")).select(F.explode("holders").alias("key"), "shingle", "all")
              .groupBy("key").agg(F.count(F.lit(1)).alias("rare"),
                                  F.slice(F.sort_array(F.collect_list(shared)), 1, BRANCHES).alias("branches")))
    return materialize(sampled.join(chosen, F.col("set_key") == F.col("key"), "left").select(
        "set_key", "lowest", (F.size("sample") - F.coalesce("rare", F.lit(0))).alias("common"), "branches"))


def _grouped(docs: DataFrame, id_column: str, gram: int, percent: int) -> DataFrame:
    """Id, ``text_key``, ``n_shingles``, ``set_key``, ``root`` of the group, and the group's smallest id as ``_id``.

    The last three are null for documents without shingles.
    """
    kind = f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}"
    keyed = docs.select(id_column, F.xxhash64("text").alias("text_key"), "text")
    described = materialize(keyed.mapInArrow(
        _describe(gram), f"{kind}, text_key long, n_shingles long, set_key binary, lowest array<long>"))
    vertices = (described.where("set_key is not null").groupBy("set_key")
                .agg(F.min(F.struct(id_column, "text_key")).alias("first"), F.first("lowest").alias("lowest")))

    branches = vertices.select("set_key", F.posexplode("lowest").alias("tree", "low"))
    busy = branches.groupBy(F.col("tree").alias("t"), F.col("low").alias("l")).agg(
        F.count(F.lit(1)).alias("n")).where("n > 1")
    social = (branches.join(busy, F.expr("tree = t and low = l")).groupBy("set_key")
              .agg(F.count(F.lit(1)).alias("trees")).where(F.col("trees") >= COMPANY).select("set_key"))
    sought = vertices.join(social, "set_key", "left_semi").select(
        "set_key", "lowest", F.col(f"first.{id_column}").alias("_id"), F.col("first.text_key").alias("_key"))
    texts = materialize(keyed.join(sought, F.col(id_column).eqNullSafe(F.col("_id"))
                                   & (F.col("text_key") == F.col("_key"))).select("set_key", "lowest", "text"))

    every = texts.select("set_key", "lowest", F.posexplode("lowest").alias("tree", "low")).select(
        "set_key", "lowest", F.xxhash64("tree", "low").alias("path"), "tree")
    members = every.where(F.col("tree") < TREES)

    def join_groups(blocks: DataFrame, roots: DataFrame | None) -> DataFrame:
        chosen = (blocks.repartition("block").sortWithinPartitions("block", "set_key")
                  .mapInArrow(_promising, "set_key binary, block long"))
        found = materialize(chosen.join(texts.select("set_key", "text"), "set_key")
                            .repartition("block").sortWithinPartitions("block", "set_key")
                            .mapInArrow(_compare(gram, percent), "a binary, b binary"))
        if roots is None:
            return connect(found)
        return roots if found.isEmpty() else connect(found.union(roots.select("node", "root")))

    roots, large, first = None, None, F.col("set_key") == F.col("first")
    for front in (members.where("tree < 2"), members.where("tree >= 2")):
        mixed = materialize(_mixed(front.drop("tree"), roots))
        left = mixed.where(F.col("n") > BLOCK).select("set_key", "lowest", "path")
        large = left if large is None else large.union(left)
        roots = join_groups(_blocks(mixed, first), roots)
    large = materialize(_mixed(large, roots))
    if not large.isEmpty():
        sampled = _sampled(texts.join(large.select("set_key"), "set_key", "left_semi"), gram)
        branches = sampled.select("set_key", "lowest", F.explode("branches").alias("path"))
        roots = join_groups(_blocks(_mixed(branches, roots), first), roots)
        central = F.row_number().over(Window.partitionBy("path").orderBy(F.desc("common"), "set_key"))
        ranked = large.join(sampled.select("set_key", "common"), "set_key").select("path", "set_key", "common")
        pivots = (ranked.withColumn("place", central).where(F.col("place") <= PIVOTS)
                  .select(F.col("path").alias("of"), F.col("set_key").alias("pivot")))
        mixed = (_mixed(large.select("set_key", "lowest", "path"), roots)
                 .join(pivots, (F.col("path") == F.col("of")) & (F.col("set_key") == F.col("pivot")), "left"))
        roots = join_groups(_blocks(mixed, F.col("pivot").isNotNull(), PIVOTS), roots)
        large = materialize(_mixed(large.select("set_key", "lowest", "path"), roots))
    if not large.isEmpty():
        others = every.where(F.col("tree") >= TREES).drop("tree").join(large.select("set_key"), "set_key", "left_semi")
        mixed = materialize(_mixed(others, roots))
        roots = join_groups(_blocks(mixed.where(F.col("n") <= BLOCK), first), roots)
        large = large.select("set_key", "lowest", "path").union(
            mixed.where(F.col("n") > BLOCK).select("set_key", "lowest", "path"))
        roots = join_groups(_tiles(materialize(_mixed(_unmet(_mixed(large, roots)), roots))), roots)

    groups = vertices.join(roots, F.col("set_key") == F.col("node"), "left").select(
        "set_key", F.coalesce("root", "set_key").alias("root"), F.col(f"first.{id_column}").alias("_id"))
    lowest = groups.groupBy(F.col("root").alias("top")).agg(F.min("_id").alias("_id"))
    named = groups.select("set_key", "root").join(lowest, F.col("root") == F.col("top")).select(
        F.col("set_key").alias("_set"), "root", "_id")
    return (described.join(named, F.col("set_key") == F.col("_set"), "left")
            .select(id_column, "text_key", "n_shingles", "set_key", "root", "_id"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", gram: int = 5, percent: int = 80) -> DataFrame:
    """``n_shingles``, ``component_id`` and ``kept`` of every document, by its id.

    Documents are linked at ``percent`` Jaccard similarity of their distinct ``gram``-word
    shingles, A-Z lower-cased, and share the smallest id that links reach. Links are confirmed
    on full sets. Null and empty texts have no shingles and are linked with nothing; shorter
    texts are one shingle. Repeated rows are copies of each other, and rows with one id stay or
    go together. Other columns are ignored, and an empty table gives an empty result.
    """
    component = F.when(F.col("set_key").isNull(), F.col(id_column)).otherwise(F.col("_id"))
    return (_grouped(docs, id_column, gram, percent)
            .select(id_column, "n_shingles", component.alias("component_id"),
                    F.col(id_column).eqNullSafe(component).alias("kept")))


def first_of_each_group(docs: DataFrame, id_column: str = "doc_id", gram: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near-duplicates, with all its columns: the one with the smallest id.

    Of rows that repeat one stays, also if their id is null. Documents without words are linked
    with nothing, so one stays for each id.
    """
    id_key = F.xxhash64(id_column, F.lit(1))
    rows = _grouped(docs, id_column, gram, percent).withColumn("id_key", id_key)
    first = (rows.groupBy("root", F.when(F.col("root").isNull(), F.col("id_key")).alias("alone"))
             .agg(F.min(F.struct(F.col(id_column).isNull().alias("none"), id_column, "id_key", "text_key")).alias("first"))
             .select(F.col("first.id_key").alias("_id_key"), F.col("first.text_key").alias("_text_key")))
    return (docs.withColumns({"_id_key": id_key, "_text_key": F.xxhash64("text")})
            .join(first, ["_id_key", "_text_key"], "left_semi")
            .dropDuplicates(["_id_key", "_text_key"]).drop("_id_key", "_text_key"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents on 4-word shingles."""
    return near_duplicates(read(spark, root, "documents"), gram=4)
