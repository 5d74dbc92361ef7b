"""Tag-weighting job: behaviour rows and action weights to ranked user tags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from personae.operators import tagweights as tw
from personae.session import run_folder
from personae.sinks.tables import materialize
from personae.sources.tables import read_table

# Parameters of the weighting as the profile team runs it.
DEFAULT_AS_OF = "2017-07-20"
DEFAULT_PLAN = 1
TOP_K = 10


def _behavior(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tag_behavior")


def _lookback(spark: SparkSession, root: str) -> DataFrame:
    return tw.behavior_lookback(_behavior(spark, root), read_table(spark, root, "act_weights"),
                                DEFAULT_AS_OF, tw.LOOKBACK_DAYS, DEFAULT_PLAN)


def _ratios(spark: SparkSession, root: str) -> DataFrame:
    counts = tw.user_tag_counts(_behavior(spark, root))
    return tw.tag_tfidf_ratio(counts, tw.tag_global_counts(counts))


def user_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stage one: rows per user and tag with the user's total tagged rows."""
    return tw.user_tag_counts(_behavior(spark, root))


def tag_global_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stage two: rows per tag over all users and the grand total."""
    return tw.tag_global_counts(tw.user_tag_counts(_behavior(spark, root)))


def tag_tfidf_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Stage three: row-count TF-IDF of each tag for each user."""
    return _ratios(spark, root)


def behavior_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour rows inside the look-back, with a user and a plan action."""
    return _lookback(spark, root)


def decayed_behavior_weights(spark: SparkSession, root: str) -> DataFrame:
    """Stage four: each kept behaviour row with its decayed TF-IDF weight."""
    return tw.decayed_behavior_weights(_lookback(spark, root), _ratios(spark, root), DEFAULT_AS_OF)


def user_tag_weights(spark: SparkSession, root: str) -> DataFrame:
    """Final weight of each tag for each user."""
    return tw.user_tag_weights(_lookback(spark, root), _ratios(spark, root), DEFAULT_AS_OF)


def rank_user_tags(spark: SparkSession, root: str) -> DataFrame:
    """All users' tags ranked by weight."""
    return tw.rank_user_tags(user_tag_weights(spark, root))


def top_tags_per_user(spark: SparkSession, root: str) -> DataFrame:
    """The ten strongest tags of every user."""
    return tw.top_tags(rank_user_tags(spark, root), TOP_K)


def rank_portrait_tags(spark: SparkSession, root: str) -> DataFrame:
    """Already scored portrait tags summed and ranked per user."""
    return tw.rank_scored_tags(read_table(spark, root, "portrait_weights"))


def weighted_profile_maps(spark: SparkSession, root: str) -> DataFrame:
    """Per user, a map of tag id to final weight."""
    return tw.weighted_profile_maps(user_tag_weights(spark, root))


def user_tag_weight_history(spark: SparkSession, root: str) -> DataFrame:
    """Ranked tag weights of every user at each month start of the behaviour span."""
    behavior = _behavior(spark, root)
    return tw.tag_weight_history(behavior, read_table(spark, root, "act_weights"),
                                 _ratios(spark, root), tw.month_starts(behavior))


def run_tag_weighting(behavior: DataFrame, action_weights: DataFrame, as_of: str | dt.date,
                      out_root: str, plan_id: int = DEFAULT_PLAN, rate: float = tw.DECAY_RATE,
                      days: int = tw.LOOKBACK_DAYS) -> DataFrame:
    """Run every stage, writing each as a table below ``out_root``.

    Each write replaces its table, so a rerun leaves the same tables.  Later
    stages read the written tables, which cuts the lineage between stages.
    Returns the ranked weights, also written as ``user_tag_ranks``.
    """
    base = out_root.rstrip("/")
    counts = materialize(tw.user_tag_counts(behavior), f"{base}/user_tag_counts")
    global_counts = materialize(tw.tag_global_counts(counts), f"{base}/tag_global_counts")
    ratios = materialize(tw.tag_tfidf_ratio(counts, global_counts), f"{base}/tag_tfidf_ratio")
    lookback = tw.behavior_lookback(behavior, action_weights, as_of, days, plan_id)
    weighted = materialize(tw.decayed_behavior_weights(lookback, ratios, as_of, rate),
                           f"{base}/weighted_behavior")
    ranked = tw.rank_user_tags(tw.sum_weighted_rows(weighted))
    return materialize(ranked, f"{base}/user_tag_ranks")


def tag_weight_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Whole weighting job with stage tables written below the work root."""
    return run_tag_weighting(_behavior(spark, root), read_table(spark, root, "act_weights"),
                             DEFAULT_AS_OF, run_folder(spark, "tag-weighting"))


# Portable SQL of the same results, over the input tables as views.

USER_TAG_COUNTS_SQL = """
WITH c AS (
  SELECT user_id, org_id, max(org_name) AS org_name, count(org_id) AS weight_m_p
  FROM tag_behavior GROUP BY user_id, org_id)
SELECT user_id, org_id, org_name, weight_m_p,
       CASE WHEN user_id IS NOT NULL
            THEN CAST(sum(weight_m_p) OVER (PARTITION BY user_id) AS BIGINT) END AS weight_m_s
FROM c
"""

TAG_GLOBAL_COUNTS_SQL = """
SELECT org_id, max(org_name) AS org_name, count(org_id) AS weight_w_p,
       (SELECT count(org_id) FROM tag_behavior) AS weight_w_s
FROM tag_behavior GROUP BY org_id
"""

TAG_TFIDF_RATIO_SQL = f"""
WITH c AS ({USER_TAG_COUNTS_SQL}), g AS ({TAG_GLOBAL_COUNTS_SQL})
SELECT c.user_id, c.org_id, c.org_name,
       (c.weight_m_p::DOUBLE / NULLIF(c.weight_m_s, 0))
       * log10(g.weight_w_s::DOUBLE / NULLIF(g.weight_w_p, 0)) AS ratio
FROM c LEFT JOIN g ON c.org_id = g.org_id
"""

BEHAVIOR_LOOKBACK_SQL = """
SELECT b.user_id, b.org_id, b.org_name, b.cnt, b.date_id, b.act_type_id, b.tag_type_id,
       w.act_weight, w.is_time_reduce
FROM tag_behavior b JOIN act_weights w ON b.act_type_id = w.act_type_id AND w.plan_id = 1
WHERE b.date_id >= DATE '2017-07-20' - 365 AND b.user_id IS NOT NULL
"""

DECAYED_BEHAVIOR_WEIGHTS_SQL = f"""
WITH l AS ({BEHAVIOR_LOOKBACK_SQL}), r AS ({TAG_TFIDF_RATIO_SQL})
SELECT l.user_id, l.org_id, l.org_name, l.cnt, l.date_id, l.act_type_id, l.tag_type_id,
       CASE WHEN l.is_time_reduce = 1 THEN exp(-0.00770164 * (DATE '2017-07-20' - l.date_id))
            WHEN l.is_time_reduce = 0 THEN 1.0 END
       * l.act_weight * l.cnt * r.ratio AS act_weight
FROM l LEFT JOIN r ON l.user_id = r.user_id AND l.org_id = r.org_id
"""

USER_TAG_WEIGHTS_SQL = f"""
SELECT user_id, org_id, max(org_name) AS org_name, sum(act_weight) AS weight
FROM ({DECAYED_BEHAVIOR_WEIGHTS_SQL}) d GROUP BY user_id, org_id
"""

RANK_USER_TAGS_SQL = f"""
SELECT user_id, org_id, org_name, weight,
       CAST(row_number() OVER (PARTITION BY user_id
            ORDER BY weight DESC NULLS LAST, org_id ASC NULLS FIRST) AS INTEGER) AS rank
FROM ({USER_TAG_WEIGHTS_SQL}) w
"""

TOP_TAGS_PER_USER_SQL = f"""
SELECT * FROM ({RANK_USER_TAGS_SQL}) r WHERE weight IS NOT NULL AND rank <= 10
"""

RANK_PORTRAIT_TAGS_SQL = """
WITH s AS (
  SELECT user_id, portrait_id, max(portrait_name) AS portrait_name, sum(weight_order) AS weight
  FROM portrait_weights WHERE user_id IS NOT NULL GROUP BY user_id, portrait_id)
SELECT user_id, portrait_id, portrait_name, weight,
       CAST(row_number() OVER (PARTITION BY user_id
            ORDER BY weight DESC NULLS LAST, portrait_id ASC NULLS FIRST) AS INTEGER) AS rank
FROM s
"""

WEIGHTED_PROFILE_MAPS_SQL = f"""
SELECT user_id,
       coalesce(map_from_entries(list(struct_pack(k := org_id, v := weight))
                FILTER (WHERE org_id IS NOT NULL)), MAP {{}}) AS tagsmap
FROM ({USER_TAG_WEIGHTS_SQL}) w GROUP BY user_id
"""

USER_TAG_WEIGHT_HISTORY_SQL = f"""
WITH span AS (SELECT min(date_id) AS lo, max(date_id) AS hi FROM tag_behavior),
dates AS (
  SELECT CAST(unnest(generate_series(
    CASE WHEN day(lo) = 1 THEN lo ELSE date_trunc('month', lo) + INTERVAL 1 MONTH END,
    hi, INTERVAL 1 MONTH)) AS DATE) AS as_of FROM span),
r AS ({TAG_TFIDF_RATIO_SQL}),
l AS (
  SELECT d.as_of, b.user_id, b.org_id, b.org_name,
         CASE WHEN w.is_time_reduce = 1 THEN exp(-0.00770164 * (d.as_of - b.date_id))
              WHEN w.is_time_reduce = 0 THEN 1.0 END * w.act_weight * b.cnt AS term
  FROM tag_behavior b JOIN act_weights w ON b.act_type_id = w.act_type_id AND w.plan_id = 1
  JOIN dates d ON b.date_id >= d.as_of - 365
  WHERE b.user_id IS NOT NULL),
s AS (
  SELECT l.as_of, l.user_id, l.org_id, max(l.org_name) AS org_name, sum(l.term) AS terms
  FROM l GROUP BY l.as_of, l.user_id, l.org_id)
SELECT s.as_of, s.user_id, s.org_id, s.org_name, s.terms * r.ratio AS weight,
       CAST(row_number() OVER (PARTITION BY s.as_of, s.user_id
            ORDER BY s.terms * r.ratio DESC NULLS LAST, s.org_id ASC NULLS FIRST) AS INTEGER)
         AS rank
FROM s LEFT JOIN r ON s.user_id = r.user_id AND s.org_id IS NOT DISTINCT FROM r.org_id
"""
