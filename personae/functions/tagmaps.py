"""Tag maps (tag id -> weight text) and their serving-store text forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinels of the serving store: a missing field and a missing tag weight.
NULL_TEXT = "NULL"
MISSING_WEIGHT = "-999999"


def sorted_entries(m: Column) -> Column:
    """Map entries as an array of (key, value) structs in UTF-8 byte order of key."""
    return F.sort_array(F.map_entries(m))


def render_map(m: Column) -> Column:
    """``{'k':'v','k2':'v2'}`` with keys sorted; a null value prints as null.

    No escaping; an empty map gives ``{}`` and a null map the text NULL.
    """
    items = F.transform(
        sorted_entries(m),
        lambda e: F.concat(F.lit("'"), e["key"], F.lit("':'"),
                           F.coalesce(e["value"], F.lit("null")), F.lit("'")),
    )
    return F.coalesce(F.concat(F.lit("{"), F.array_join(items, ","), F.lit("}")),
                      F.lit(NULL_TEXT))


def missing_weight(value: Column) -> Column:
    """A null or empty weight becomes the sentinel -999999."""
    return F.when(value.isNull() | (value == ""), F.lit(MISSING_WEIGHT)).otherwise(value)


def fill_missing_values(m: Column) -> Column:
    """Same keys; null or empty values replaced by the missing-weight sentinel."""
    return F.transform_values(m, lambda _k, v: missing_weight(v))


def fill_blank(text: Column) -> Column:
    """Null or zero-length text becomes NULL; white space is kept."""
    return F.when(text.isNull() | (F.length(text) == 0), F.lit(NULL_TEXT)).otherwise(text)
