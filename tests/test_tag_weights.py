"""Tag weighting on small hand-built rows, including every edge the weights define."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from personae.operators import tagweights as tw

AS_OF = "2017-07-20"
BEHAVIOR = "user_id bigint, org_id string, org_name string, cnt bigint, date_id date, " \
           "act_type_id int, tag_type_id int"


def d(text):
    return dt.date.fromisoformat(text)


@pytest.fixture()
def behavior(spark):
    rows = [
        (1, "a", "A", 2, d("2017-07-20"), 1, 1),   # age 0
        (1, "a", "A", 1, d("2017-04-21"), 1, 1),   # one half-life
        (1, "b", "B", 3, d("2016-07-20"), 2, 1),   # day 365, no decay
        (2, "a", "A", 1, d("2016-07-19"), 1, 1),   # day 366: outside, still counted in ratios
        (2, "c", "C", 1, d("2017-07-20"), 3, 1),   # unknown decay flag
        (2, "c", "C", 4, d("2017-07-20"), 4, 1),   # action outside the plan
        (3, "b", "B", 1, d("2017-10-18"), 1, 1),   # future row: factor above 1
        (None, "b", "B", 1, d("2017-07-20"), 1, 1),  # counts only in global totals
    ]
    return spark.createDataFrame(rows, BEHAVIOR)


@pytest.fixture()
def weights(spark):
    return spark.createDataFrame([(1, 1, 2.0, 1), (2, 1, 0.5, 0), (3, 1, 1.0, 2), (4, 2, 9.0, 0)],
                                 "act_type_id int, plan_id int, act_weight double, "
                                 "is_time_reduce int")


def _pipeline(behavior, weights):
    counts = tw.user_tag_counts(behavior)
    ratios = tw.tag_tfidf_ratio(counts, tw.tag_global_counts(counts))
    lookback = tw.behavior_lookback(behavior, weights, AS_OF)
    return counts, ratios, lookback


def test_ratios(behavior, weights):
    _, ratios, _ = _pipeline(behavior, weights)
    got = {(r.user_id, r.org_id): r.ratio for r in ratios.collect()}
    assert got[(1, "a")] == pytest.approx(0.283979, abs=1e-6)
    assert got[(1, "b")] == pytest.approx(0.141990, abs=1e-6)
    assert got[(2, "a")] == pytest.approx(0.141990, abs=1e-6)
    assert got[(2, "c")] == pytest.approx(0.401373, abs=1e-6)
    assert got[(3, "b")] == pytest.approx(0.425969, abs=1e-6)
    assert got[(None, "b")] is None


def test_row_weights(behavior, weights):
    _, ratios, lookback = _pipeline(behavior, weights)
    rows = tw.decayed_behavior_weights(lookback, ratios, AS_OF).collect()
    got = sorted((r.user_id, r.org_id, str(r.date_id), r.act_weight) for r in rows)
    assert [(u, t, day) for u, t, day, _ in got] == [
        (1, "a", "2017-04-21"), (1, "a", "2017-07-20"), (1, "b", "2016-07-20"),
        (2, "c", "2017-07-20"), (3, "b", "2017-10-18")]
    w = {(u, day): x for u, _, day, x in got}
    assert w[(1, "2017-07-20")] == pytest.approx(1.135917, abs=1e-6)
    assert w[(1, "2017-04-21")] == pytest.approx(0.283979, abs=1e-6)
    assert w[(1, "2016-07-20")] == pytest.approx(0.212984, abs=1e-6)
    assert w[(2, "2017-07-20")] is None
    assert w[(3, "2017-10-18")] == pytest.approx(1.703876, abs=1e-6)


def test_ranking_of_user_one(behavior, weights):
    _, ratios, lookback = _pipeline(behavior, weights)
    ranked = tw.rank_user_tags(tw.user_tag_weights(lookback, ratios, AS_OF), user_id=1)
    got = [(r.org_id, round(r.weight, 6), r.rank) for r in ranked.orderBy("rank").collect()]
    assert got == [("a", 1.419896, 1), ("b", 0.212984, 2)]


def test_renaming_a_tag_changes_no_number(spark, behavior, weights):
    renamed = behavior.withColumn(
        "org_name", F.when((F.col("user_id") == 1) & (F.col("cnt") == 2), "A2")
        .otherwise(F.col("org_name")))
    _, r1, l1 = _pipeline(behavior, weights)
    _, r2, l2 = _pipeline(renamed, weights)
    w1 = {(r.user_id, r.org_id): r.weight for r in tw.user_tag_weights(l1, r1, AS_OF).collect()}
    w2 = {(r.user_id, r.org_id): r.weight for r in tw.user_tag_weights(l2, r2, AS_OF).collect()}
    assert w1 == w2


def test_term_frequencies_sum_to_one(spark, sf001):
    from personae.sources.tables import read_table
    counts = tw.user_tag_counts(read_table(spark, sf001, "tag_behavior"))
    sums = counts.where(F.col("org_id").isNotNull() & F.col("user_id").isNotNull()).groupBy(
        "user_id").agg(F.sum(F.col("weight_m_p") / F.col("weight_m_s")).alias("s")).collect()
    assert sums and all(math.isclose(r.s, 1.0, rel_tol=1e-9) for r in sums)


def test_decay_halves_in_ninety_days(spark):
    row = spark.range(1).select(tw.decay_factor(F.lit("2017-04-21").cast("date"), AS_OF,
                                                F.lit(1)).alias("f")).first()
    assert row.f == pytest.approx(0.5, abs=1e-6)


def test_history_equals_single_dates(spark, behavior, weights):
    counts = tw.user_tag_counts(behavior)
    ratios = tw.tag_tfidf_ratio(counts, tw.tag_global_counts(counts))
    dates = ["2016-08-01", "2017-04-21", "2017-07-20", "2017-10-18"]
    as_of = spark.range(1).select(F.array(*[F.lit(d).cast("date") for d in dates])
                                  .alias("as_of_dates"))
    history = tw.tag_weight_history(behavior, weights, ratios, as_of).collect()
    for day in dates:
        single = tw.user_tag_weights(tw.behavior_lookback(behavior, weights, day), ratios, day)
        want = {(r.user_id, r.org_id): (r.org_name, r.weight) for r in single.collect()}
        got = {(r.user_id, r.org_id): (r.org_name, r.weight)
               for r in history if str(r.as_of) == day}
        assert got.keys() == want.keys()
        for key, (name, weight) in want.items():
            assert got[key][0] == name
            assert (weight is None and got[key][1] is None) or got[key][1] == pytest.approx(weight)


def test_month_starts(spark):
    df = spark.createDataFrame([(d("2016-01-15"),), (d("2016-04-01"),)], "date_id date")
    got = tw.month_starts(df).first().as_of_dates
    assert [str(x) for x in got] == ["2016-02-01", "2016-03-01", "2016-04-01"]
