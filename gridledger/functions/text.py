"""Text keys and cleaners as native column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_all(col: Column) -> Column:
    """Strip all leading and trailing white space (``trim`` keeps tabs)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def blank_to_null(col: Column) -> Column:
    t = trim_all(col)
    return F.when(t != "", t)


#: Substrings removed from point-of-interconnection names, in this order.
POI_NOISE = ["substation", "kv", "tbd", " at "]


def poi_token_key(col: Column) -> Column:
    """Word-order-independent key of a point-of-interconnection name."""
    s = F.regexp_replace(F.lower(col), "-", " ")
    for noise in POI_NOISE:
        s = F.replace(s, F.lit(noise), F.lit(""))
    words = F.filter(F.split(s, r"\s+"), lambda w: w != "")
    return F.nullif(F.array_join(F.array_sort(words), " "), F.lit(""))


#: Four-digit years counted as mentions; matched without word boundaries.
YEAR_PATTERN = r"(199[0-9]|20[0-2][0-9])"


def year_mentions(col: Column) -> Column:
    """Struct of earliest, latest (null for a single match) and count."""
    years = F.transform(F.regexp_extract_all(col, F.lit(YEAR_PATTERN), 1), lambda y: y.cast("long"))
    n = F.size(years).cast("long")
    return F.struct(
        F.array_min(years).alias("earliest_year"),
        F.when(n > 1, F.array_max(years)).alias("latest_year"),
        n.alias("n_mentions"))


def first_of_multivalue(col: Column, delimiters: str = ",;") -> Column:
    """First item of a delimited value, trimmed; empty is null."""
    head = F.get(F.split(col, f"[{re.escape(delimiters)}]", 2), 0)
    return blank_to_null(head)


def split_items(col: Column, delimiter_pattern: str = ";") -> Column:
    """Distinct non-empty trimmed items of a delimited value."""
    items = F.transform(F.split(col, delimiter_pattern), trim_all)
    return F.array_distinct(F.filter(items, lambda x: x != ""))


def snake_case(name: str) -> str:
    """Column name to snake case: camel boundaries, spaces and slashes."""
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", name)
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    s = re.sub(r"[ /]+", "_", s)
    s = re.sub(r"_+", "_", s)
    return s.lower()


def stable_id(*parts: Column) -> Column:
    """Signed 64-bit content key: the first 8 bytes of MD5, little-endian.

    Parts are trimmed, lower-cased, null as empty and joined by one space.
    """
    text = F.concat_ws(" ", *[F.lower(trim_all(F.coalesce(p.cast("string"), F.lit("")))) for p in parts])
    h = F.md5(text)
    little_endian = F.concat(*[F.substring(h, 15 - 2 * i, 2) for i in range(8)])
    return F.conv(little_endian, 16, -10).cast("long")


def format_fixed(col: Column, decimals: int = 3) -> Column:
    """``col`` with a fixed number of decimals; null stays null."""
    return F.when(col.isNotNull(), F.format_string(f"%.{decimals}f", col))


def normalize_code(col: Column, width: int) -> Column:
    """Zero-pad a numeric code to ``width`` digits without ever truncating.

    Whitespace is stripped and a trailing ``.0`` (a code read as a float) is
    dropped. Text that is not all digits, or longer than ``width``, gives
    null, so a bad code never passes as a valid one.
    """
    digits = F.regexp_replace(trim_all(col.cast("string")), r"\.0+$", "")
    ok = digits.rlike(r"^[0-9]+$") & (F.length(digits) <= width)
    return F.when(ok, F.lpad(digits, width, "0"))


def parent_code(code: Column, width: int) -> Column:
    """The first ``width`` characters of a normalised code (a county's state,
    a tract's county); null for a null or shorter code."""
    return F.when(F.length(code) >= width, F.substring(code, 1, width))


def keyword_flags(col: Column, patterns: dict[str, str]) -> list[Column]:
    """One boolean column per named case-insensitive regular expression;
    null text gives null flags."""
    return [F.when(col.isNotNull(), col.rlike("(?i)" + pattern)).alias(name) for name, pattern in patterns.items()]
