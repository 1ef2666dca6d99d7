"""Quality rules for documents, and for the hosts they come from.

Each document is measured once. A host's failure rate for a rule is shrunk towards the rate
of all hosts by a beta prior fitted to them, so that a host with few documents is not
condemned for one of them. Documents of hosts that still fail too often are dropped as well.
Some signs of a bad page are no proof: a good page may hold a table of symbols. They count
against a document only if its host shows them regularly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.session import materialize

from . import text as tx
from .tables import read

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Rules by name, on the counts above, that fail a document by themselves.
RULES = {"too_short": "n_words < 10", "too_repetitive": "100 * n_repeat_words > 20 * n_words"}
#: Signs that fail a document only on a host that shows them regularly.
SIGNS = {"many_symbols": "10 * n_symbols > n_words", "repeated_lines": "n_dup_lines > 2"}


def _repeats(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once in their document, and which occurred before in it."""
    own = keys ^ tx.mix(doc.astype(np.uint64), 3)
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    twice = again.copy()
    twice[order[:-1][same]] = True
    return twice, again


def measure(texts: pa.Array, gram: int = 5) -> list[np.ndarray]:
    """The counts of each text, in the order of ``COUNTS``."""
    words = tx.find_words(texts)
    data, edges, n = words.data, words.edges, len(texts)

    def per_text(mask):
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[edges])

    begin, doc = tx.windows(words, gram)
    twice, _ = _repeats(tx.span_hashes(words.hashes(), begin, begin + gram), doc)
    cover = np.zeros(len(words.starts) + gram + 1, np.int32)
    np.add.at(cover, begin[twice], 1)
    np.add.at(cover, begin[twice] + gram, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover)[:len(words.starts)] > 0)])

    starts, ends = tx.lines(data, edges)
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    line_doc = np.searchsorted(edges, starts, "right") - 1
    _, again = _repeats(tx.span_hashes(tx._BYTE_VALUES[data], starts, ends), line_doc)
    return [words.counts(), per_text(~tx.WHITE[data] & ((data & 0xC0) != 0x80)), per_text(SYMBOLS[data]),
            np.bincount(line_doc[again], minlength=n), np.diff(covered[words.first])]


def _measured(batches):
    for part in tx.slices(batches):
        yield pa.RecordBatch.from_arrays(
            [part.column(0), part.column(1), *(pa.array(x, pa.int64()) for x in measure(part.column("text")))],
            [*part.schema.names[:2], *COUNTS])


def judge_hosts(measured: DataFrame, host_column: str, max_rate: float) -> DataFrame:
    """One row per host: its documents, the shrunk rate of each rule and sign, and ``host_failed``.

    The beta prior has the mean of the host rates, and the strength at which their spread is
    what the prior and the number of documents explain (method of moments).
    """
    hosts = materialize(measured.groupBy(host_column).agg(
        F.count(F.lit(1)).alias("n_docs"), *(F.sum(F.expr(rule).cast("long")).alias(name) for name, rule in (RULES | SIGNS).items())))
    rates = {name: F.col(name) / F.col("n_docs") for name in RULES | SIGNS}
    fit = hosts.agg(F.avg(1 / F.col("n_docs")).alias("inverse"), *(
        f(rate).alias(f"{name}_{kind}") for name, rate in rates.items()
        for kind, f in (("mean", F.avg), ("spread", F.var_pop)))).first()
    shrunk = {}
    for name in rates:
        mean, spread = fit[f"{name}_mean"] or 0.0, fit[f"{name}_spread"] or 0.0
        noise = mean * (1 - mean)
        beyond = spread - noise * (fit["inverse"] or 0.0)
        strength = min(max(noise / beyond - 1, 1.0), 1000.0) if beyond > 0 else 1000.0
        shrunk[name] = (F.col(name) + mean * strength) / (F.col("n_docs") + strength)
    return hosts.select(host_column, "n_docs", *(x.alias(f"{name}_rate") for name, x in shrunk.items()),
                        (F.greatest(*shrunk.values()) > max_rate).alias("host_failed"))


def apply_rules(docs: DataFrame, id_column: str = "doc_id", host_column: str = "source",
                max_host_rate: float = 0.5, max_sign_rate: float = 0.01) -> DataFrame:
    """Counts of every document, ``base_failed`` by its own rules, its host's rates, and ``kept``.

    A host fails if a rule or sign holds for more than ``max_host_rate`` of its documents. A sign is
    forgiven where it holds for at most ``max_sign_rate`` of them.

    A null or empty text has no words and fails. Documents without a host form one host.
    Repeated rows each count. An empty table gives an empty result.
    """
    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in (id_column, host_column)]
    measured = materialize(docs.select(id_column, host_column, "text").mapInArrow(
        _measured, ", ".join([*kinds, *(f"{c} long" for c in COUNTS)])))
    hosts = judge_hosts(measured, host_column, max_host_rate).withColumnRenamed(host_column, "of")
    failed = F.expr(" or ".join(f"({rule})" for rule in RULES.values()))
    shown = F.expr(" or ".join(f"({sign} and {name}_rate > {max_sign_rate})" for name, sign in SIGNS.items()))
    return (measured.join(hosts, F.col(host_column).eqNullSafe(F.col("of")))
            .select(id_column, *COUNTS, failed.alias("base_failed"), *(f"{name}_rate" for name in RULES | SIGNS),
                    "host_failed", (~failed & ~F.col("host_failed") & ~shown).alias("kept")))


def host_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and verdicts of every document, with ``source`` as its host."""
    return apply_rules(read(spark, root, "documents"))
