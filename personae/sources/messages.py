"""Payment-authorisation messages: JSON payloads with five text fields."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Payload fields read from each message and the names they take.
PAYLOAD_FIELDS = {
    "OID_AUTHORDER": "order_id",
    "NO_IDCARD": "identity",
    "BE_IDCARD": "score",
    "OID_TRADERNO": "merchant",
    "DEVICE_ID": "device",
}

MESSAGE_COLUMNS = ("topic", "partition", "offset", "timestamp")

# A JSON number that is the value of a key.  Quoted, it keeps its text, which
# ``from_json`` would write anew (0.70 becomes 0.7).  Each match begins where
# the last one ended and passes whole strings, so text inside quotes is never
# taken for a number.
QUOTED = r'"(?:[^"\\]|\\.)*+"'
KEYED_NUMBER = (rf'(\G(?:[^"]|{QUOTED}(?!\s*+:\s*+-?[0-9]))*+{QUOTED}\s*+:\s*+)'
                r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,}])")


def _envelope(fields: Iterable[str]) -> T.StructType:
    """The payload as the first of two values of an object, so that text after it cannot pass unseen."""
    return T.StructType([
        T.StructField("v", T.StructType([T.StructField(name, T.StringType()) for name in fields])),
        T.StructField("end", T.IntegerType()),
        T.StructField("_corrupt", T.StringType())])


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = MESSAGE_COLUMNS,
                    fields: Mapping[str, str] = PAYLOAD_FIELDS) -> DataFrame:
    """Decode every message with an explicit schema; ``fields`` maps payload fields to columns.

    A missing field, JSON null or the text null gives NULL; a number keeps
    its JSON text; empty text stays.  Values that are not exactly one JSON
    object (bad syntax, truncation, text after the object, the literal null,
    arrays) are flagged ``corrupt`` with all fields NULL, never a failure.
    """
    wrapped = F.concat(F.lit('{"v":'), F.regexp_replace("value", KEYED_NUMBER, '$1"$2"'), F.lit(',"end":1}'))
    parsed = F.from_json("wrapped", _envelope(fields),
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
                          "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    staged = (messages.select(*keep, "value", wrapped.alias("wrapped"))
              .select("*", parsed.alias("j")))
    whole = (F.col("j.v").isNotNull() & F.col("j._corrupt").isNull() & (F.col("j.end") == 1)
             & (F.size(F.json_object_keys("wrapped")) == 2))
    corrupt = ~F.coalesce(whole, F.lit(False))

    def field(name: str) -> Column:
        text = F.col(f"j.v.{name}")
        return F.when(~corrupt & (text != "null"), text)

    return staged.select(*keep, "value",
                         *[field(src).alias(dst) for src, dst in fields.items()],
                         corrupt.alias("corrupt"))
