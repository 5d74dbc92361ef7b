"""Physical plans: filters reach the parquet scan, columns are pruned, no Python runs."""

from __future__ import annotations

import io
import contextlib

import pytest

from personae.plans import first_visit, identity_labels, profile_export, tag_weighting


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_lookback_date_filter_is_pushed(spark, sf001):
    text = plan_text(tag_weighting.behavior_lookback(spark, sf001))
    assert "PushedFilters: [IsNotNull(date_id), GreaterThanOrEqual(date_id" in text


def test_day_scan_is_pushed_and_pruned(spark, sf001):
    text = plan_text(profile_export.profiles_for_day(spark, sf001))
    assert "EqualTo(data_date,2019-01-20)" in text


def test_click_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(first_visit.click_token_counts(spark, sf001))
    assert "ReadSchema: struct<line:string>" in text


@pytest.mark.parametrize("query", [
    tag_weighting.rank_user_tags, first_visit.first_visit_summary, first_visit.visit_rollup,
    profile_export.invert_tag_maps, profile_export.profile_duplicates,
    identity_labels.daily_identity_metrics, identity_labels.rejected_messages,
])
def test_no_python_in_plan(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert "Python" not in text and "ArrowEval" not in text


def test_tag_weights_share_the_behaviour_scan(spark, sf001):
    df = tag_weighting.user_tag_weights(spark, sf001)
    df.collect()
    final = plan_text(df).split("== Final Plan ==")[1].split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
    assert final.count("Scan parquet") <= 3


def test_order_upsert_reads_the_archive_once(spark, sf001):
    text = plan_text(identity_labels.daily_identity_metrics(spark, sf001))
    assert text.split("\n\n(")[0].count("Scan parquet") == 3
