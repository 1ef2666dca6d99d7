"""Mixing of sources to target weights by capped water-filling.

All sources share the corpus's words by weight, but none may be repeated more than
``max_epochs`` times; what a capped source leaves over is shared by the others, by weight.
Filling all sources to one common level per weight, each up to its cap, gives the same
targets without a loop: with sources in order of cap per weight, the level is the largest of
``(total - caps before) / weights from here on``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.session import materialize

from .tables import read

#: Leading bits of the draws by which words are summed to find where a source's last document is cut.
LEADING_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words of each source of rows with ``source`` and ``size``.

    Sources take the weights in turn, in order of code points, null last. Only one row per
    source is gathered to rank them.
    """
    total, by_ratio = Window.partitionBy(), Window.orderBy("ratio", "place")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    cap = F.col("source_size") * max_epochs
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
            .withColumn("weight", F.element_at(F.lit([float(x) for x in weights]),
                                               ((F.col("place") - 1) % len(weights) + 1).cast("int")))
            .withColumn("ratio", cap / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(total) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
                        / (F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
            .select("source", "source_size",
                    F.least(cap.cast("double"), F.max("level").over(total) * F.col("weight")).alias("target")))


def _draw(id_column: str, seed: int) -> Column:
    """A document's place in the seeded order of its source. Only repeated rows share one."""
    return F.xxhash64(F.lit(seed), F.col(id_column), "text")


def _shares(sized: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Per source: how often all its documents are taken whole (``whole``), and the draw (``cut``) up
    to which they are taken once more. At the cut itself, ``rest`` of ``tied`` words are taken.

    Words are summed by the draws' leading bits first, and only documents with the same leading
    bits as the cut are put in order. One row per source is the result.
    """
    targets = (source_targets(sized, weights, max_epochs).withColumnRenamed("source", "of")
               .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size")))
                           .otherwise(0).cast("long"))
               .withColumn("more", F.round("target").cast("long") - F.col("whole") * F.col("source_size")))
    targets = materialize(targets)
    lead = F.shiftright("draw", 64 - LEADING_BITS)

    def crossing(sums: DataFrame, order: str, more: str) -> DataFrame:
        """The row of each source at which the sum of ``words`` passes ``more``, and what is left for it."""
        upto = F.sum("words").over(Window.partitionBy("source").orderBy(order))
        return (sums.withColumn("upto", upto).withColumn("rest", F.col(more) - F.col("upto") + F.col("words"))
                .where((F.col("rest") >= 0) & (F.col("upto") > F.col(more))))

    sums = sized.groupBy("source", lead.alias("lead")).agg(F.sum("size").alias("words"))
    leads = crossing(sums.join(targets.select("of", "more"), F.col("source").eqNullSafe(F.col("of"))), "lead", "more")
    leads = leads.select(F.col("source").alias("in"), F.col("lead").alias("at"), F.col("rest").alias("left"))
    near = (sized.join(F.broadcast(leads), F.col("source").eqNullSafe(F.col("in")) & (lead == F.col("at")))
            .groupBy("source", "draw", "left").agg(F.sum("size").alias("words")))
    cuts = crossing(near, "draw", "left").select(
        F.col("source").alias("in"), F.col("draw").alias("cut"), "rest", F.col("words").alias("tied"))
    return materialize(targets.join(cuts, F.col("of").eqNullSafe(F.col("in")), "left").drop("in", "more"))


def _taken() -> Column:
    """Words to take of a document, from its size and draw and its source's shares."""
    again = (F.when(F.col("draw") < F.col("cut"), F.col("size"))
             .when(F.col("draw") == F.col("cut"), F.expr("size * rest div tied")).otherwise(0))
    return (F.col("whole") * F.col("size") + again).cast("long")


def mix_sources(docs: DataFrame, id_column: str = "doc_id", weights: tuple[float, ...] = (5, 2, 1),
                max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """``size``, ``source_size``, ``target`` and ``taken`` words of every document, by its id.

    Documents are taken whole, as often as their source's target holds the source. What then
    remains of the target is filled with whole documents in a seeded order, of which the last
    is cut. A null or empty text has size 0 and is taken 0 times; a null source is a source of
    its own. Repeated rows each count. An empty table gives an empty result.
    """
    sized = materialize(docs.select(id_column, "source", word_count("text").alias("size"),
                                    _draw(id_column, seed).alias("draw")))
    shares = _shares(sized.select("source", "size", "draw"), weights, max_epochs)
    return (sized.join(F.broadcast(shares), F.col("source").eqNullSafe(F.col("of")))
            .select(id_column, "size", "source_size", "target", _taken().alias("taken")))


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", weights: tuple[float, ...] = (5, 2, 1),
                    max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """The mix itself, with the columns of ``docs``: each document as often as it is taken whole, and
    the last one of a source cut after the words that remain. Documents of which nothing is taken go."""
    columns = docs.columns
    sized = docs.select(F.struct(*columns).alias("doc"), "source", word_count("text").alias("size"),
                        _draw(id_column, seed).alias("draw"))
    shares = _shares(materialize(sized.select("source", "size", "draw")), weights, max_epochs)
    pieces = F.split("doc.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    rest = F.col("taken") - (F.col("turn") - 1) * F.col("size")
    text = F.when(rest >= F.col("size"), F.col("doc.text")).otherwise(
        F.array_join(F.slice(pieces, F.lit(1), rest.cast("int")), ""))
    new = {"text": text}
    if "n_chars" in columns:
        new["n_chars"] = F.when(rest >= F.col("size"), F.col("doc.n_chars")).otherwise(F.length(text)).cast(
            docs.schema["n_chars"].dataType)
    return (sized.join(F.broadcast(shares), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("taken", _taken())
            .where(F.col("taken") > 0)
            .withColumn("turn", F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))))
            .select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in columns)))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mix_sources(read(spark, root, "documents"))
