"""Queries whose result SQL cannot state exactly, checked against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from personae.plans import first_visit, identity_labels, profile_export


def within(estimate, exact):
    return abs(estimate - exact) <= (1 if exact < 10 else 0.1 * exact)


@pytest.mark.parametrize("root_name", ["sf0.01", "sf0.1"])
def test_approx_event_visitors(spark, data_root, root_name):
    root = f"{data_root}/{root_name}"
    exact = {(r.data_date, r.event): r.visitors
             for r in first_visit.daily_event_visitors(spark, root).collect()}
    approx = {(r.data_date, r.event): r.visitors
              for r in first_visit.approx_daily_event_visitors(spark, root).collect()}
    assert approx.keys() == exact.keys()
    assert all(within(approx[k], exact[k]) for k in exact)


def test_approx_identity_metrics(spark, sf001):
    cols = ["SUM_ID_EYE_CPS_CNT_NOW", "SUM_ID_EYE_CPS_DEV_CNT_NOW", "SUM_ID_EYE_CPS_TRD_CNT_NOW"]
    exact = {(r.identity, r.day): r for r in identity_labels.daily_identity_metrics(spark, sf001).collect()}
    approx = {(r.identity, r.day): r
              for r in identity_labels.approx_daily_identity_metrics(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, row in exact.items():
        assert all(within(approx[k][c], row[c]) for c in cols)
        assert approx[k][cols[0]] >= 1


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_approx_visit_quantiles(spark, data_root, root_name):
    root = f"{data_root}/{root_name}"
    summary = first_visit.first_visit_summary(spark, root).select("visit_num", "duration_s")
    rows = summary.collect()
    n = len(rows)
    depth = sorted(r.visit_num for r in rows)
    duration = sorted(r.duration_s for r in rows)
    for q in first_visit.approx_visit_quantiles(spark, root).collect():
        for values, got in ((depth, q.visit_num), (duration, q.duration_s)):
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            target = q.quantile * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sorted_cell_positions(spark, sf001):
    rows = profile_export.sort_profile_cells(spark, sf001).collect()
    cells = profile_export.profile_cells(spark, sf001).collect()
    assert sorted(tuple(r)[:4] for r in rows) == sorted(tuple(r) for r in cells)
    assert sorted(r.pos for r in rows) == list(range(len(rows)))
    keys = [(r.rowkey.encode(), r.family.encode(), r.qualifier.encode())
            for r in sorted(rows, key=lambda r: r.pos)]
    assert keys == sorted(keys)


def test_rejected_plus_accepted_is_everything(spark, sf001):
    from personae.sources.tables import read_table
    total = read_table(spark, sf001, "auth_messages").count()
    rejected = identity_labels.rejected_messages(spark, sf001).count()
    accepted = identity_labels.accepted_messages(spark, sf001).count()
    assert rejected + accepted == total


def test_order_merge_is_idempotent(spark, sf001):
    from personae.operators import orders as od
    from personae.sources.tables import read_table
    merged = identity_labels.order_state_merge(spark, sf001)
    updates = od.order_updates(identity_labels.latest_orders(spark, sf001))
    again = od.upsert_rows(merged, updates)
    assert sorted(again.collect()) == sorted(merged.collect())
    assert merged.select(F.countDistinct("OID_AUTHORDER")).first()[0] == merged.count()
    assert read_table(spark, sf001, "order_snapshot").count() <= merged.count()
