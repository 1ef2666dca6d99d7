"""Records from stored web pages, parsed with regular expressions.

Stored pages are not always well-formed (unclosed paragraphs), so a strict
XML parser is not an option; block and label patterns are matched instead,
as native column expressions over the page table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.text import trim_all

BLOCK = r'(?s)<div class="state-block"(?: id="([^"]*)")?[^>]*>(.*?)(?=<div class="state-block"|</body>|$)'
LABEL = r"<strong[^>]*>([^<]*)"
DEFAULT_LABELS = {"Permitting Authority": "authority_raw", "Description": "description"}


def _after_label(body, label: str):
    pattern = r"(?s)<strong>\s*" + label.replace(" ", r"\s+") + r"\s*:\s*</strong>([^<]*)"
    v = trim_all(F.regexp_extract(body, pattern, 1))
    return F.when(body.rlike(pattern), v)


def extract_html_records(pages: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """One row per state block: heading (else block id), labelled texts, the first link, and
    ``unknown_labels``, those outside ``labels`` in page order.
    """
    labels = labels or DEFAULT_LABELS
    ids = F.regexp_extract_all(F.col("html"), F.lit(BLOCK), 1)
    bodies = F.regexp_extract_all(F.col("html"), F.lit(BLOCK), 2)
    blocks = pages.select("page_id", F.posexplode(bodies).alias("i", "body"), ids.alias("ids")).select(
        "page_id", "body", F.get(F.col("ids"), F.col("i")).alias("block_id"))
    heading = trim_all(F.regexp_extract(F.col("body"), r"(?s)<h3[^>]*>(.*?)</h3>", 1))
    found = F.transform(F.regexp_extract_all(F.col("body"), F.lit(LABEL), 1), trim_all)
    unknown = F.filter(found, lambda l: ~F.regexp_replace(l, r"\s*:$", "").isin(*labels))
    return blocks.select(
        "page_id",
        F.when(heading != "", heading).otherwise(F.col("block_id")).alias("state"),
        *[_after_label(F.col("body"), k).alias(v) for k, v in labels.items()],
        F.nullif(F.regexp_extract(F.col("body"), r'href="([^"]*)"', 1), F.lit("")).alias("link"),
        unknown.alias("unknown_labels"))
