"""What identities spent: the latest amount of every accepted order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from personae.operators import messages as mg
from personae.sources.messages import MESSAGE_COLUMNS, PAYLOAD_FIELDS, decode_messages

PRICED_FIELDS = {**PAYLOAD_FIELDS, "TRANS_AMT": "amount"}
AMOUNT_PATTERN = r"^-?[0-9]{1,18}(\.[0-9]{1,2})?\z"
AMOUNT_TYPE = "decimal(38,2)"


def decode_priced(messages: DataFrame) -> DataFrame:
    """Messages decoded with their ``amount`` text."""
    return decode_messages(messages, MESSAGE_COLUMNS, PRICED_FIELDS)


def plain_amount(text: Column) -> Column:
    """The amount as an exact number, or NULL if it is missing or not a plain amount."""
    return F.when(text.rlike(AMOUNT_PATTERN), text).cast(AMOUNT_TYPE)


def latest_priced(accepted: DataFrame) -> DataFrame:
    """Latest version of every order among accepted records with their ``amount`` text.

    Returns ``order_id``, ``identity``, ``device``, ``merchant``, ``day``,
    ``amount`` (NULL if missing or not a plain amount) and the ``version``
    that decides which record of an order is the latest.
    """
    version = F.struct(*mg.VERSION_ORDER)
    latest = accepted.groupBy("order_id").agg(
        F.max_by(F.struct("identity", "device", "merchant", "amount"), version).alias("r"),
        F.max(version).alias("version"))
    return latest.select("order_id", "r.identity", "r.device", "r.merchant",
                         F.to_date("version.timestamp").alias("day"),
                         plain_amount(F.col("r.amount")).alias("amount"), "version")


def priced_orders(messages: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Latest version of every accepted order of an archive with its amount."""
    accepted = mg.at_allowed_merchant(mg.confident(decode_priced(messages)), allowlist)
    return latest_priced(mg.with_order_id(accepted))
