"""Validation and filtering of decoded payment messages.

A record is accepted when it is not corrupt, has an identity and a score,
its score is a number strictly above the threshold, it was paid at a
merchant of an allowed industry, and it has an order id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personae.functions.scores import score_above, score_above_lexical
from personae.operators.cells import cells_to_rows

SCORE_THRESHOLD = 0.7

# Industry codes whose merchants may label identities.
ALLOWED_INDUSTRY_CODES = ("A01001", "A01003", "A01005", "A02003", "A02005",
                          "A02007", "A02008", "A06001", "A06004", "A06007")

MERCHANT_FAMILY = "info"
MERCHANT_QUALIFIERS = ("oid_traderno", "industry_category_code", "merchant_name")

RECORD_COLUMNS = ("topic", "partition", "offset", "timestamp", "order_id", "identity",
                  "score", "merchant", "device")

# Order of an order's versions: the latest record wins.
VERSION_ORDER = ("timestamp", "topic", "partition", "offset")


def records(decoded: DataFrame) -> DataFrame:
    """The record columns of decoded messages, without payload or flags."""
    return decoded.select(*RECORD_COLUMNS)


def identified(decoded: DataFrame) -> DataFrame:
    """Not corrupt, with an identity and a score (an empty identity passes)."""
    return decoded.where(~F.col("corrupt") & F.col("identity").isNotNull()
                         & F.col("score").isNotNull())


def confident(decoded: DataFrame, threshold: float = SCORE_THRESHOLD,
              lexical: bool = False) -> DataFrame:
    """Identified records whose score passes; ``lexical`` keeps the old text test."""
    test = (score_above_lexical(F.col("score"), str(threshold)) if lexical
            else score_above(F.col("score"), threshold))
    return identified(decoded).where(test)


def merchant_rows(cells: DataFrame) -> DataFrame:
    """The merchant dimension: one row per row key with its latest values."""
    return cells_to_rows(cells, MERCHANT_FAMILY, MERCHANT_QUALIFIERS)


def merchant_allowlist(cells: DataFrame,
                       codes: Sequence[str] = ALLOWED_INDUSTRY_CODES) -> DataFrame:
    """Merchant ids whose latest industry code is one of ``codes``, exactly."""
    rows = merchant_rows(cells).where(
        F.col("industry_category_code").isin(list(codes)) & F.col("oid_traderno").isNotNull())
    return rows.groupBy("oid_traderno").agg(
        F.max_by("industry_category_code", "industry_category_code_version")
        .alias("industry_category_code"))


def allowlist_for(merchants: DataFrame, cells: DataFrame,
                  codes: Sequence[str] = ALLOWED_INDUSTRY_CODES) -> DataFrame:
    """The allowlist as far as it concerns ``merchants``, the merchant ids of a bounded batch.

    The whole dimension is read, but only rows that ever named one of these
    merchants are grouped, with all their cells, so their latest values are
    those of the whole dimension.  They are few, so one task groups them.
    """
    cells = cells.where((F.col("family") == MERCHANT_FAMILY) & F.col("qualifier").isin(
        "oid_traderno", "industry_category_code"))
    named = cells.where(F.col("qualifier") == "oid_traderno").join(
        F.broadcast(merchants.toDF("value")), "value", "left_semi")
    concerned = cells.join(F.broadcast(named.select("rowkey")), "rowkey", "left_semi")
    return merchant_allowlist(concerned.repartition(1), codes)


def at_allowed_merchant(records_df: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Semi join on the merchant id.  The allowlist is one row per merchant:
    adaptive execution broadcasts it once its real size is known to be small.
    """
    ids = allowlist.select(F.col("oid_traderno").alias("merchant"))
    return records_df.join(ids, "merchant", "left_semi")


def allowed_merchant_messages(decoded: DataFrame, allowlist: DataFrame,
                              threshold: float = SCORE_THRESHOLD) -> DataFrame:
    """Confident records paid at an allowed merchant, one row per delivery."""
    return records(at_allowed_merchant(confident(decoded, threshold), allowlist))


def with_order_id(records_df: DataFrame) -> DataFrame:
    """Records whose order id is present and not empty."""
    return records_df.where(F.col("order_id").isNotNull() & (F.col("order_id") != ""))


def latest_orders(accepted: DataFrame) -> DataFrame:
    """Latest record per order id, by timestamp, topic, partition and offset.

    ``max_by`` aggregates partially on the map side, so re-sent orders and a
    busy identity never gather in one task.  ``version`` keeps the ordering
    key for later merges.
    """
    version = F.struct(*VERSION_ORDER)
    latest = with_order_id(accepted).groupBy("order_id").agg(
        F.max_by(F.struct("identity", "device", "merchant", "timestamp"), version).alias("r"),
        F.max(version).alias("version"))
    return latest.select("order_id", "r.identity", "r.device", "r.merchant",
                         F.to_date("r.timestamp").alias("day"), "version")


def stamp_day(messages: DataFrame, time_col: str | None = "timestamp") -> DataFrame:
    """Each message with its day: the date of ``time_col``, or today when None."""
    day = F.to_date(F.col(time_col)) if time_col else F.current_date()
    return messages.withColumn("day", day)


def screen_messages(decoded: DataFrame, allowlist: DataFrame, threshold: float = SCORE_THRESHOLD,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Every decoded message with ``reason``, its first failing check (NULL if accepted).

    ``keep`` names further decoded columns to return.

    Checks in order: corrupt, no_identity, no_score, low_score,
    merchant_not_allowed, no_order_id.  The allowlist has one row per
    merchant, so the left join never multiplies messages.
    """
    ids = allowlist.select(F.col("oid_traderno").alias("merchant"), F.lit(True).alias("_allowed"))
    checked = decoded.join(ids, "merchant", "left")
    reason = (F.when(F.col("corrupt"), "corrupt")
              .when(F.col("identity").isNull(), "no_identity")
              .when(F.col("score").isNull(), "no_score")
              .when(~score_above(F.col("score"), threshold), "low_score")
              .when(F.col("_allowed").isNull(), "merchant_not_allowed")
              .when(F.col("order_id").isNull() | (F.col("order_id") == ""), "no_order_id"))
    return checked.select(*RECORD_COLUMNS, *keep, "value", reason.alias("reason"))


def rejected_messages(decoded: DataFrame, allowlist: DataFrame,
                      threshold: float = SCORE_THRESHOLD) -> DataFrame:
    """Messages the label job does not accept, each with its first failing check."""
    screened = screen_messages(decoded, allowlist, threshold)
    return screened.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "value", "reason")


def accepted_messages(decoded: DataFrame, allowlist: DataFrame,
                      threshold: float = SCORE_THRESHOLD) -> DataFrame:
    """The complement of ``rejected_messages``: records that pass every check."""
    return with_order_id(allowed_merchant_messages(decoded, allowlist, threshold))
