"""Small made-up tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from personae.operators import cells, common, messages, offsets, orders, outcomes, profiles, tagweights, visits
from personae.streaming.source import MESSAGE_SCHEMA

DAY = dt.date(2024, 3, 1)
CELL = "rowkey string, family string, qualifier string, value string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def table(spark, schema, *values):
    return spark.createDataFrame(list(values), schema)


def test_upsert_replaces_addressed_cells_only(spark):
    current = table(spark, CELL, ("a", "cf", "x", "1"), ("a", "cf", "y", "2"), ("a", "other", "x", "3"), ("b", "cf", "x", "4"))
    updates = table(spark, CELL, ("a", "cf", "x", "9"), ("c", "cf", "x", None))
    once = cells.upsert_cells(current, updates)
    assert rows(once) == rows(cells.upsert_cells(once, updates)) == [
        ("a", "cf", "x", "9"), ("a", "cf", "y", "2"), ("a", "other", "x", "3"), ("b", "cf", "x", "4"), ("c", "cf", "x", None)]


def test_last_known_cells(spark):
    days = table(spark, f"{CELL}, day date", ("a", "cf", "x", "1", DAY), ("a", "cf", "x", "0", DAY + dt.timedelta(1)),
                 ("a", "cf", "y", "7", DAY), ("b", "cf", "x", "5", DAY))
    assert rows(cells.latest_cells(days, "day")) == [
        ("a", "cf", "x", "0", DAY + dt.timedelta(1)), ("a", "cf", "y", "7", DAY), ("b", "cf", "x", "5", DAY)]


def test_merchant_rows_take_the_latest_value_of_each_column(spark):
    at = lambda hour: dt.datetime(2024, 3, 1, hour)
    found = messages.merchant_rows(table(
        spark, f"{CELL}, version_ts timestamp_ntz", ("r", "info", "oid_traderno", "m", at(1)),
        ("r", "info", "industry_category_code", "old", at(1)), ("r", "info", "industry_category_code", " new ", at(2)),
        ("r", "audit", "merchant_name", "no", at(3)), ("s", "info", "unknown", "x", at(1)), ("t", "audit", "x", "x", at(1))))
    assert rows(found.select("rowkey", *messages.MERCHANT_QUALIFIERS)) == [("r", "m", " new ", None), ("s", None, None, None)]


def test_profile_duplicates(spark):
    big = {str(i): "1" for i in range(101)}
    found = profiles.profile_duplicates(table(
        spark, "cookieid string, data_date string, reserve string, tagsmap map<string,string>",
        ("a", "d1", None, {"x": "1", "y": ""}), ("a", "d2", "r", {"y": None, "x": "1"}), ("a", "d1", None, {"x": "2"}),
        ("b", "d1", None, big), ("c", "d1", None, big), (None, "d1", None, None), (None, "d2", None, None), ("a", "d1", None, {})))
    assert rows(found) == sorted([
        ("a", "{'x':'1','y':'-999999'}", 2), ("a", "{'x':'2'}", 1), ("a", "{}", 1), ("-1", "{'-1':'-1'}", 2),
        (None, "NULL", 2)], key=repr)


def test_preview_and_row_count(spark):
    some = table(spark, "seq long, x string", (5, "e"), (1, "a"), (3, None), (2, "b"), (2, "b"))
    assert sorted(tuple(r) for r in common.preview(some, ["seq"], 3).collect()) == [(1, "a"), (2, "b"), (2, "b")]
    assert common.preview(some, ["seq"]).count() == 5
    assert rows(common.row_count(some)) == [(5,)] and rows(common.row_count(some.limit(0))) == [(0,)]


def test_scored_tags_are_summed_and_ranked(spark):
    found = tagweights.rank_scored_tags(table(
        spark, "user_id long, portrait_id string, portrait_name string, weight_order double",
        (1, "a", "old", 1.0), (1, "a", "zed", None), (1, "b", None, 3.0), (1, "b", None, -2.0), (1, "c", "c", None),
        (1, "d", "d", 5.0), (2, "a", "a", -1.0), (None, "a", "a", 9.0)))
    assert rows(found) == [(1, "a", "zed", 1.0, 2), (1, "b", None, 1.0, 3), (1, "c", "c", None, 4), (1, "d", "d", 5.0, 1),
                           (2, "a", "a", -1.0, 1)]


def test_top_tags_and_profile_maps(spark):
    weights = table(spark, "user_id long, org_id string, org_name string, weight double",
                    *[(1, f"t{i:02}", "n", float(i)) for i in range(12)], (2, "x", "n", None), (3, None, "n", 4.0))
    top = tagweights.top_tags(tagweights.rank_user_tags(weights))
    assert rows(top.where("user_id = 1").select("org_id", "rank")) == [(f"t{12 - i:02}", i) for i in range(10, 0, -1)]
    assert rows(top.where("user_id <> 1")) == [(3, None, "n", 4.0, 1)]
    maps = {r.user_id: r.tagsmap for r in tagweights.weighted_profile_maps(weights).collect()}
    assert maps == {1: {f"t{i:02}": float(i) for i in range(12)}, 2: {"x": None}, 3: {}}


def test_conversion_by_entry_event(spark):
    entry = table(spark, "cookie_id string, start_event string", ("a", "open"), ("b", "open"), ("c", None), ("d", "view"))
    flags = outcomes.conversion_flag(table(
        spark, "id string, event string, result string", ("a", "checkout", "success"), ("a", "checkout", "fail"),
        ("b", "checkout", "SUCCESS"), ("c", "checkout", "success"), ("x", "checkout", "success"), (None, "checkout", "success")))
    assert rows(outcomes.conversion_by_entry_event(entry, flags)) == [("open", 2, 1), ("view", 1, 0), (None, 1, 1)]


def test_duplicate_lines(spark):
    lines = table(spark, "line_id long, line string", (4, "a"), (1, "a"), (9, "a"), (2, "a "), (3, ""), (5, ""))
    assert rows(visits.duplicate_click_lines(lines)) == [("", 2, 3, 5), ("a", 3, 1, 9)]


def test_label_changes(spark):
    schema = "NO_IDCARD string, DATADATE string, OID_AUTHORDER string, DEVICE_ID string, OID_TRADERNO string"
    before = table(spark, schema, ("a", "2024-03-01", "1", "d", "m"), ("b", "2024-03-01", "2", "null", "m"))
    after = table(spark, schema, ("a", "2024-03-01", "1", "d", "m"), ("c", "2024-03-01", "2", "null", "m"))
    changes = orders.label_changes(orders.daily_identity_metrics(before), orders.daily_identity_metrics(after))
    assert rows(changes) == [("b", DAY, 1, 0, 1, None, None, None), ("c", DAY, None, None, None, 1, 0, 1)]


def test_unread_messages_and_their_batches(spark):
    time = dt.datetime(2024, 3, 1, 23, 59, 59)
    archive = table(spark, MESSAGE_SCHEMA, *[("t", p, offset, time, None, None) for p in (0, 1) for offset in range(10, 16)],
                    ("t", 0, 15, time, None, None), ("retry", 0, 3, time, None, None))
    saved = table(spark, "topic string, partitionnum string, untiloffset string", ("t", "0", "13"), ("other", "1", "99"))
    unread = offsets.unconsumed_messages(archive, saved)
    assert rows(unread.select("topic", "partition", "offset")) == sorted(
        [("t", 0, 13), ("t", 0, 14), ("t", 0, 15), ("t", 0, 15), ("retry", 0, 3), *[("t", 1, i) for i in range(10, 16)]], key=repr)
    batches = offsets.rate_capped_batches(archive, saved, cap=2)
    assert rows(batches) == sorted([("t", 0, 13, 0), ("t", 0, 14, 0), ("t", 0, 15, 1), ("retry", 0, 3, 0),
                                    *[("t", 1, i, (i - 10) // 2) for i in range(10, 16)]], key=repr)


def test_messages_are_stamped_with_their_day(spark):
    late = table(spark, MESSAGE_SCHEMA, ("t", 0, 1, dt.datetime(2024, 3, 1, 23, 59, 59, 999999), None, None),
                 ("t", 0, 2, dt.datetime(2024, 3, 2), None, None))
    assert rows(messages.stamp_day(late).select("offset", "day")) == [(1, DAY), (2, DAY + dt.timedelta(1))]
