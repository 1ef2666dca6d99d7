"""Record-shaped text: dict literals and stored geocoder responses, read with
``from_json`` into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def dict_literal_to_json(text: Column) -> Column:
    """Rewrite a Python dict literal with simple values as JSON text.

    Single-quoted keys and strings become double-quoted, and ``None``,
    ``True`` and ``False`` outside quotes become ``null``, ``true`` and
    ``false``. ``from_json`` would otherwise null every field of the record.
    """
    quoted = F.regexp_replace(text, r"'((?:[^'\\]|\\.)*)'", '"$1"')
    words = {"None": "null", "True": "true", "False": "false"}
    out = quoted
    for word, value in words.items():
        # a bare word outside quotes: preceded by ':' or '[' or ',' and spaces
        out = F.regexp_replace(out, r"([:\[,]\s*)" + word + r"(?=\s*[,}\]])", "$1" + value)
    return out


def flatten_record_column(df: DataFrame, col: str, schema: T.StructType | str, prefix: str = "") -> DataFrame:
    """Replace a column of dict-literal text with one prefixed column per
    field of ``schema``. Malformed text gives null fields; absent keys give
    null."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    parsed = F.from_json(dict_literal_to_json(F.col(col)), schema, {"mode": "PERMISSIVE"})
    rest = [c for c in df.columns if c != col]
    return df.select(*rest, *[parsed[f.name].alias(prefix + f.name) for f in schema.fields])


#: Shape of a stored geocoder response: ranked results, each with typed
#: address components (``locality``, ``county``, ...).
GEOCODE_SCHEMA = T.StructType([
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("formatted_address", T.StringType()),
        T.StructField("accuracy_type", T.StringType()),
        T.StructField("address_components", T.StructType([
            T.StructField("city", T.StringType()),
            T.StructField("county", T.StringType()),
            T.StructField("state", T.StringType()),
        ])),
    ]))),
])

#: Result types that name a locality smaller than a county.
TOWN_RESULT_TYPES = ["place", "city", "town", "village"]


def flatten_geocode_results(responses: DataFrame, response: str = "response") -> DataFrame:
    """Locality name, type and county from each stored response's first
    result.

    A town-type result is named by its city; a county-type result by its
    county; other or missing results give nulls. Other columns pass through.
    """
    first = F.get(F.from_json(F.col(response), GEOCODE_SCHEMA)["results"], 0)
    kind = F.lower(first["accuracy_type"])
    comps = first["address_components"]
    name = (F.when(kind.isin(*TOWN_RESULT_TYPES), comps["city"])
            .when(kind == "county", comps["county"]))
    rest = [c for c in responses.columns if c != response]
    return responses.select(
        *rest,
        name.alias("geocoded_locality_name"),
        F.when(kind.isin(*TOWN_RESULT_TYPES), F.lit("city")).when(kind == "county", F.lit("county"))
        .alias("geocoded_locality_type"),
        F.when(name.isNotNull(), comps["county"]).alias("geocoded_containing_county"))
