"""Tag weighting: row-count TF-IDF with time decay and action weights.

The weight of tag t for user u is built in four stages:

1. term counts: behaviour rows per (user, tag) and per user, all history;
2. global counts: rows per tag over all users and the grand total;
3. ratio = (rows(u,t) / rows(u)) * log10(rows / rows(t));
4. per behaviour row inside the look-back window,
   weight = decay * action weight * cnt * ratio, where decay is
   exp(-rate * age in days) for decaying actions and 1 otherwise.

Counts are rows, not ``cnt`` or distinct users, and the ratio covers all
history, not the look-back window.  Tags are grouped by id; the name carried
along is the greatest name seen, so two spellings of one id stay one tag.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from personae.operators.common import drop_null_keys

# exp(-rate * 90) = 1/2: a 90-day half-life.
DECAY_RATE = 0.00770164
LOOKBACK_DAYS = 365


def _date(value: str | dt.date) -> Column:
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def user_tag_counts(behavior: DataFrame) -> DataFrame:
    """Rows per (user, tag) over all history with the user's total tagged rows.

    A null tag counts 0; the null user forms a group but has a null total.
    The per-user total is a window over the already aggregated counts, so a
    heavy user costs at most one row per tag of the vocabulary.
    """
    counts = behavior.groupBy("user_id", "org_id").agg(
        F.max("org_name").alias("org_name"),
        F.count("org_id").alias("weight_m_p"),
    )
    per_user = Window.partitionBy("user_id")
    return counts.select(
        "user_id", "org_id", "org_name", "weight_m_p",
        F.when(F.col("user_id").isNotNull(), F.sum("weight_m_p").over(per_user))
        .alias("weight_m_s"),
    )


def tag_global_counts(counts: DataFrame) -> DataFrame:
    """Rows per tag over all users, and the grand total of tagged rows.

    Built from the (user, tag) counts, and the grand total from the per-tag
    totals, so every branch shares one scan and one shuffle of the
    behaviour table.  The grand total is a one-row aggregate joined by
    broadcast.
    """
    per_tag = counts.groupBy("org_id").agg(
        F.max("org_name").alias("org_name"),
        F.sum("weight_m_p").alias("weight_w_p"),
    )
    total = per_tag.agg(F.coalesce(F.sum("weight_w_p"), F.lit(0)).alias("weight_w_s"))
    return per_tag.crossJoin(F.broadcast(total))


def tag_tfidf_ratio(counts: DataFrame, global_counts: DataFrame) -> DataFrame:
    """Row-count TF-IDF of each tag for each user over all history.

    NULL when a factor is NULL or a divisor is 0 (null user, null tag).
    The null-safe join lets the null tag meet its zero total (its ratio is
    NULL either way) and keeps Spark from adding a not-null filter to one
    side only, so both sides reuse the same aggregated counts.
    """
    tags = global_counts.select(F.col("org_id").alias("_tag"), "weight_w_p", "weight_w_s")
    joined = counts.join(tags, counts["org_id"].eqNullSafe(tags["_tag"]), "left")
    tf = F.try_divide(F.col("weight_m_p").cast("double"), F.col("weight_m_s").cast("double"))
    idf = F.log10(F.try_divide(F.col("weight_w_s").cast("double"),
                               F.col("weight_w_p").cast("double")))
    return joined.select("user_id", "org_id", "org_name", (tf * idf).alias("ratio"))


def select_weight_plan(action_weights: DataFrame, plan_id: int = 1) -> DataFrame:
    """The weight rows of one weighting plan."""
    return action_weights.where(F.col("plan_id") == plan_id).select(
        "act_type_id", "act_weight", "is_time_reduce")


def behavior_lookback(behavior: DataFrame, action_weights: DataFrame,
                      as_of: str | dt.date, days: int = LOOKBACK_DAYS,
                      plan_id: int = 1) -> DataFrame:
    """Behaviour rows that enter weighting, each with its plan's action weight.

    Keeps rows on or after ``as_of - days`` (no upper bound), with a user,
    and with an action of the plan; a row matches every weight row of its
    action.  The date filter reaches the parquet scan.  The plan is a small
    dimension: Spark broadcasts it when its measured size is under the
    broadcast threshold and shuffles otherwise.
    """
    rows = drop_null_keys(behavior.where(F.col("date_id") >= F.date_sub(_date(as_of), days)),
                          "user_id")
    return rows.join(select_weight_plan(action_weights, plan_id), "act_type_id", "inner").select(
        "user_id", "org_id", "org_name", "cnt", "date_id", "act_type_id", "tag_type_id",
        "act_weight", "is_time_reduce")


def decay_factor(date_col: Column, as_of: str | dt.date, flag: Column,
                 rate: float = DECAY_RATE) -> Column:
    """exp(-rate * age) for decaying actions (flag 1), 1 for flag 0, else NULL.

    Rows after ``as_of`` have a negative age and a factor above 1.
    """
    age = F.datediff(_date(as_of), date_col)
    return (F.when(flag == 1, F.exp(-F.lit(rate) * age))
            .when(flag == 0, F.lit(1.0)))


def row_weight_terms(lookback: DataFrame, as_of: str | dt.date,
                     rate: float = DECAY_RATE) -> Column:
    """decay * action weight * cnt for one look-back row (NULL if any is NULL)."""
    return (decay_factor(F.col("date_id"), as_of, F.col("is_time_reduce"), rate)
            * F.col("act_weight") * F.col("cnt"))


def with_ratio(rows: DataFrame, ratios: DataFrame) -> DataFrame:
    """``rows`` with the ratio of their (user, tag), NULL when there is none.

    The keys are compared null-safely: a null tag meets the null-tag ratio,
    which is NULL anyway, and Spark adds no not-null filter to the ratio
    side, so the ratio's counts share their scan and shuffle with the tag
    totals.  Both sides are one row per key after aggregation.
    """
    r = ratios.select(F.col("user_id").alias("_u"), F.col("org_id").alias("_t"), "ratio")
    cond = rows["user_id"].eqNullSafe(r["_u"]) & rows["org_id"].eqNullSafe(r["_t"])
    return rows.join(r, cond, "left").drop("_u", "_t")


def decayed_behavior_weights(lookback: DataFrame, ratios: DataFrame,
                             as_of: str | dt.date, rate: float = DECAY_RATE) -> DataFrame:
    """Each kept behaviour row with its decayed, action-weighted TF-IDF weight."""
    joined = with_ratio(lookback, ratios)
    return joined.select(
        "user_id", "org_id", "org_name", "cnt", "date_id", "act_type_id", "tag_type_id",
        (row_weight_terms(lookback, as_of, rate) * F.col("ratio")).alias("act_weight"))


def sum_weighted_rows(weighted: DataFrame) -> DataFrame:
    """Final tag weights from weighted behaviour rows (nulls skipped)."""
    return weighted.groupBy("user_id", "org_id").agg(
        F.max("org_name").alias("org_name"), F.sum("act_weight").alias("weight"))


def user_tag_weights(lookback: DataFrame, ratios: DataFrame, as_of: str | dt.date,
                     rate: float = DECAY_RATE) -> DataFrame:
    """Sum of a user's decayed behaviour weights per tag.

    The ratio is constant within (user, tag), so the decayed terms are summed
    first (map-side partial aggregation absorbs hot users and tags) and
    multiplied by the ratio after: the join then sees one row per
    (user, tag) instead of one per behaviour row.
    """
    terms = lookback.groupBy("user_id", "org_id").agg(
        F.max("org_name").alias("org_name"),
        F.sum(row_weight_terms(lookback, as_of, rate)).alias("terms"))
    return with_ratio(terms, ratios).select(
        "user_id", "org_id", "org_name", (F.col("terms") * F.col("ratio")).alias("weight"))


def rank_tags(weights: DataFrame, key: str = "org_id", weight: str = "weight",
              user_id: int | None = None) -> DataFrame:
    """Number each user's tags from 1: weight descending, nulls last, ties by key.

    A user holds at most one row per tag, so each window partition is
    bounded by the tag vocabulary.
    """
    if user_id is not None:
        weights = weights.where(F.col("user_id") == user_id)
    order = Window.partitionBy("user_id").orderBy(
        F.col(weight).desc_nulls_last(), F.col(key).asc_nulls_first())
    return weights.withColumn("rank", F.row_number().over(order))


def rank_user_tags(weights: DataFrame, user_id: int | None = None) -> DataFrame:
    """All users' tags (or one user's) in descending weight order with a rank."""
    return rank_tags(weights, user_id=user_id).select(
        "user_id", "org_id", "org_name", "weight", "rank")


def top_tags(ranked: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` strongest tags with a known weight per user."""
    return ranked.where(F.col("weight").isNotNull() & (F.col("rank") <= k))


def rank_scored_tags(scored: DataFrame, user_id: int | None = None) -> DataFrame:
    """Already scored portrait tags summed per (user, portrait) and ranked."""
    sums = scored.where(F.col("user_id").isNotNull()).groupBy("user_id", "portrait_id").agg(
        F.max("portrait_name").alias("portrait_name"),
        F.sum("weight_order").alias("weight"))
    return rank_tags(sums, key="portrait_id", user_id=user_id).select(
        "user_id", "portrait_id", "portrait_name", "weight", "rank")


def weighted_profile_maps(weights: DataFrame) -> DataFrame:
    """Per user a map of tag id to final weight (null weights kept as values)."""
    entry = F.when(F.col("org_id").isNotNull(), F.struct("org_id", "weight"))
    return weights.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(entry)).alias("tagsmap"))


def month_starts(behavior: DataFrame) -> DataFrame:
    """One row holding the sorted first-of-month dates inside the behaviour date span.

    A one-row aggregate: safe to broadcast, and its size depends on the time
    span only, never on the number of rows.
    """
    span = behavior.agg(F.min("date_id").alias("lo"), F.max("date_id").alias("hi"))
    first = F.when(F.dayofmonth("lo") == 1, F.col("lo")).otherwise(
        F.add_months(F.trunc("lo", "month"), 1))
    return span.select(F.when(first <= F.col("hi"), F.sequence(
        first, F.col("hi"), F.expr("INTERVAL 1 MONTH"))).alias("as_of_dates"))


def tag_weight_history(behavior: DataFrame, action_weights: DataFrame, ratios: DataFrame,
                       as_of_dates: DataFrame, days: int = LOOKBACK_DAYS, plan_id: int = 1,
                       rate: float = DECAY_RATE) -> DataFrame:
    """Tag weights for every date of ``as_of_dates`` (one row, sorted date array).

    For each as-of date ``a`` the weight equals ``user_tag_weights`` run with
    that date.  Rows are not copied per date: the decay splits as
    exp(-rate*(a-base)) * exp(rate*(d-base)), so each row only needs ``k``,
    the number of as-of dates whose look-back window it falls in (the first
    ``k`` of them).  Terms are summed per (user, tag, k), suffix sums over k
    (at most one row per date) give each date's total, and the date factor
    is applied last.  Work grows with the rows plus (users x tags x dates).
    """
    dates = F.broadcast(as_of_dates.select("as_of_dates"))
    rows = drop_null_keys(behavior, "user_id").join(
        select_weight_plan(action_weights, plan_id), "act_type_id", "inner").crossJoin(dates)
    base = F.col("as_of_dates")[0]
    k = F.size(F.filter("as_of_dates", lambda a: a <= F.date_add(F.col("date_id"), days)))
    flag = F.col("is_time_reduce")
    amount = F.col("act_weight") * F.col("cnt")
    decaying = F.when(flag == 1, amount * F.exp(F.lit(rate) * F.datediff(F.col("date_id"), base)))
    flat = F.when(flag == 0, amount)
    known = F.when(flag.isin(0, 1) & amount.isNotNull(), 1)
    grouped = rows.withColumn("k", k).where(F.col("k") > 0).groupBy(
        "user_id", "org_id", "k").agg(
        F.max("org_name").alias("org_name"), F.sum(decaying).alias("e"),
        F.sum(flat).alias("z"), F.count(known).alias("n")).crossJoin(dates)
    down = Window.partitionBy("user_id", "org_id").orderBy(F.col("k").desc())
    upto = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    suffix = grouped.select(
        "user_id", "org_id", "k", "as_of_dates",
        F.coalesce(F.lead("k").over(down), F.lit(0)).alias("k_below"),
        F.max("org_name").over(upto).alias("org_name"),
        F.sum("e").over(upto).alias("e"), F.sum("z").over(upto).alias("z"),
        F.sum("n").over(upto).alias("n"))
    per_date = suffix.select(
        "user_id", "org_id", "org_name", "e", "z", "n",
        F.explode(F.slice("as_of_dates", F.col("k_below") + 1, F.col("k") - F.col("k_below")))
        .alias("as_of"), F.col("as_of_dates")[0].alias("base"))
    terms = F.coalesce(F.col("e"), F.lit(0.0)) * F.exp(-F.lit(rate) * F.datediff("as_of", "base")) \
        + F.coalesce(F.col("z"), F.lit(0.0))
    weighted = with_ratio(per_date, ratios).select(
        "as_of", "user_id", "org_id", "org_name",
        F.when(F.col("n") > 0, terms * F.col("ratio")).alias("weight"))
    order = Window.partitionBy("as_of", "user_id").orderBy(
        F.col("weight").desc_nulls_last(), F.col("org_id").asc_nulls_first())
    return weighted.withColumn("rank", F.row_number().over(order))
