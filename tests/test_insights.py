"""Customer questions on small made-up rows: brute force, hot keys and odd values."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from personae.operators import audience, funnel, groups, related, segments, trends, visitors
from personae.plans.identity_labels import catch_up_labels
from personae.sinks import tables as sinks
from personae.streaming.source import MESSAGE_SCHEMA

ORDERS = "OID_AUTHORDER string, NO_IDCARD string, DEVICE_ID string, OID_TRADERNO string, DATADATE string"


@pytest.mark.parametrize("seed", range(3))
def test_linked_identities(spark, seed):
    """Random links, one long chain and one device that many identities share."""
    rng = random.Random(seed)
    uses = [(f"p{rng.randrange(60)}", f"d{rng.randrange(90)}") for _ in range(90)]
    uses += [(f"c{i:02}", f"link{i + j}") for i in range(40) for j in (0, 1)]
    uses += [(f"h{i}", "hot") for i in range(200)] + [("h0", "p"), ("lone", "null"), ("lone", ""), ("Lone", "null")]
    uses += [("", "hot"), ("null", "link3"), ("é", "x"), ("z", "x")]
    rng.shuffle(uses)
    orders = spark.createDataFrame([(str(n), i, d, "m", "2024-01-01") for n, (i, d) in enumerate(uses)], ORDERS)
    parent = {i: i for i, _ in uses if i not in ("", "null")}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    by_device, devices = defaultdict(list), defaultdict(set)
    for i, d in uses:
        if i in parent and d not in ("", "null"):
            by_device[d].append(i)
    for members in by_device.values():
        for i in members:
            a, b = sorted((top(i), top(members[0])), key=str.encode)
            parent[b] = a
    for d, members in by_device.items():
        devices[top(members[0])].add(d)
    size = defaultdict(int)
    for i in parent:
        size[top(i)] += 1
    got = {tuple(r) for r in groups.linked_identities(orders).collect()}
    assert got == {(i, top(i), size[top(i)], len(devices[top(i)])) for i in parent}


def sessions_by_hand(clicks):
    seen = defaultdict(set)
    for cookie, event, day, time in clicks:
        try:
            at = dt.datetime.strptime(f"{day} {time}", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        if cookie and len(time) == 8:
            seen[cookie].add((at, event or ""))
    count = defaultdict(lambda: [0, set()])
    for cookie, events in seen.items():
        events, start = sorted(events), 0
        for i in range(1, len(events) + 1):
            if i == len(events) or (events[i][0] - events[i - 1][0]).total_seconds() > 1800:
                reached, last = 0, dt.datetime.min
                for at, event in events[start:i]:
                    # The earliest fitting second is the best choice for every step.
                    if reached < 3 and at > last and any(e == funnel.STEPS[reached] and t == at for t, e in events[start:i]):
                        reached, last = reached + 1, at
                for step in range(1, 4):
                    row = count[events[start][0].date(), step, funnel.STEPS[step - 1]]
                    row[0] += reached >= step
                    row[1] |= {cookie} if reached >= step else set()
                start = i
    return {(*key, n, len(cookies)) for key, (n, cookies) in count.items()}


@pytest.mark.parametrize("seed", range(2))
def test_purchase_funnel(spark, seed):
    rng = random.Random(seed)
    base = dt.datetime(2024, 3, 1, 20)
    clicks = []
    for _ in range(3000):
        # A third of the clicks come from one cookie.
        cookie = "hot" if rng.random() < 0.33 else f"c{rng.randrange(60)}"
        at = base + dt.timedelta(seconds=rng.choice([rng.randrange(40_000), 1800 * rng.randrange(20) + rng.randrange(3)]))
        clicks.append((cookie, rng.choice(["view", "cart", "pay", "open", "VIEW", None]), at.strftime("%Y-%m-%d"),
                       at.strftime("%H:%M:%S")))
    clicks += clicks[:100] + [("", "view", "2024-03-01", "09:00:00"), (None, "view", "2024-03-01", "09:00:00"),
                              ("x", "view", "2024-03-01", "9:00:00"), ("x", "view", "2024-02-30", "09:00:00"),
                              ("only", None, "2024-05-01", "09:00:00")]
    rows = spark.createDataFrame(clicks, "cookie string, event string, data_date string, time string")
    assert {tuple(r) for r in funnel.purchase_funnel(rows).collect()} == sessions_by_hand(clicks)


@pytest.mark.parametrize("wide, cells, tile", [(64, 1 << 24, 2048), (3, 60, 4), (0, 1 << 24, 7)])
def test_related_tags(spark, monkeypatch, wide, cells, tile):
    for name, value in (("WIDE", wide), ("CELLS", cells), ("TILE", tile)):
        monkeypatch.setattr(related, name, value)
    rng = random.Random(4)
    rows = [(rng.randrange(40), f"t{min(int(rng.expovariate(0.2)), 30)}") for _ in range(300)]
    rows += [(99, f"t{i}") for i in range(31)] + [(None, "t1"), (3, None), (1000, "alone"), (5, "T1"), (5, "")]
    users = defaultdict(set)
    for user, tag in rows:
        if user is not None and tag is not None:
            users[tag].add(user)
    want = set()
    for tag, own in users.items():
        found = sorted((-len(own & other) / len(own | other), name, len(own & other))
                       for name, other in users.items() if name != tag and own & other)
        want |= {(tag, name, both, -low, rank) for rank, (low, name, both) in enumerate(found[:10], 1)}
    behavior = spark.createDataFrame(rows + rows[:50], "user_id long, org_id string")
    assert {tuple(r) for r in related.related_tags(behavior).collect()} == want


def test_audience_tag_index(spark):
    profiles = spark.createDataFrame(
        [("a", {"x": "1", "y": None}), ("a", {"x": "2"}), ("b", {"y": "1"}), ("c", None), ("d", {}), (None, {"x": "1"})],
        "cookieid string, tagsmap map<string,string>")
    members = spark.createDataFrame([("a",), ("a",), ("c",), ("stranger",), (None,)], "id string")
    rows = {r.tag: tuple(r)[1:] for r in audience.audience_tag_index(profiles, members).collect()}
    assert rows == {"x": (1, 1, 200.0), "y": (2, 1, 100.0)}
    nobody = {r.tag: r.tag_index for r in audience.audience_tag_index(profiles, members.limit(0)).collect()}
    assert nobody == {"x": None, "y": None}
    everyone = audience.audience_tag_index(profiles, profiles.selectExpr("cookieid as id")).collect()
    assert {r.tag_index for r in everyone} == {100.0}


def scaled(rows):
    last, own = max(r[1] for r in rows), defaultdict(list)
    for identity, day, amount in rows:
        own[identity].append((day, amount or 0))
    values = {i: (max(d for d, _ in of), len(of), sum((x for _, x in of), Decimal(0))) for i, of in own.items()}
    raw = {i: ((last - d).days, math.log1p(n), math.log1p(max(float(s), 0))) for i, (d, n, s) in values.items()}
    points = np.array(list(raw.values()))
    spread = points.std(0)
    return dict(zip(raw, (points - points.mean(0)) / np.where(spread > 0, spread, 1), strict=True)), values


def test_customer_segments_are_tight(spark, monkeypatch):
    """Found from a small sample of the points, then moved over all customers."""
    monkeypatch.setattr(segments, "SAMPLE", 150)
    rng = random.Random(8)
    rows = []
    for i in range(900):
        kind = rng.choice([(1, 3, 5), (20, 1, 900), (12, 9, 40), (5, 1, 2)])
        rows += [(f"i{i}", dt.date(2024, 3, 30) - dt.timedelta(days=kind[0] + rng.randrange(4)),
                  rng.choice([None, Decimal(round(rng.expovariate(1 / kind[2]), 2)).quantize(Decimal("0.01"))]))
                 for _ in range(rng.randint(1, 2 * kind[1]))]
    orders = spark.createDataFrame(rows, "identity string, day date, amount decimal(38,2)")
    got = {r.identity: r for r in segments.customer_value_segments(orders).collect()}
    points, values = scaled(rows)
    assert {i: (r.orders, r.spend) for i, r in got.items()} == {i: (n, s) for i, (_, n, s) in values.items()}
    ids = sorted(points)
    x, own = np.array([points[i] for i in ids]), np.array([got[i].segment for i in ids])
    means = np.array([x[own == s].mean(0) for s in range(1, 6)])
    far = ((x[:, None] - means) ** 2).sum(2)
    assert (far.argmin(1) + 1 != own).mean() <= 0.01
    assert far[np.arange(len(x)), own - 1].sum() <= 0.4 * (x ** 2).sum()
    spend = [np.mean([float(got[i].spend) for i in ids if got[i].segment == s]) for s in range(1, 6)]
    assert spend == sorted(spend, reverse=True)


def test_few_customers(spark):
    day = dt.date(2024, 3, 1)
    rows = [("a", day, Decimal(5)), ("b", day, Decimal(5)), ("c", day, None), ("", day, Decimal(-3))]
    orders = spark.createDataFrame(rows, "identity string, day date, amount decimal(38,2)")
    found = {r.identity: r.segment for r in segments.customer_value_segments(orders).collect()}
    assert found == {"a": 1, "b": 1, "c": 2, "": 2}
    assert segments.customer_value_segments(orders.limit(0)).count() == 0


T0 = dt.datetime(2024, 3, 1, 12)
CELLS = "rowkey string, family string, qualifier string, value string, version_ts timestamp_ntz"


def paid(offset, order, identity, day=1, device="d", score="0.9"):
    payload = {"OID_AUTHORDER": order, "NO_IDCARD": identity, "BE_IDCARD": score, "OID_TRADERNO": "m", "DEVICE_ID": device}
    return ("t", 0, offset, dt.datetime(2024, 3, day, 12, 0, offset), None, json.dumps(payload))


@pytest.fixture(scope="module")
def archive(spark):
    cells = [("m", "info", "oid_traderno", "m", T0), ("m", "info", "industry_category_code", "A01001", T0)]
    return {
        "merchant_cells": spark.createDataFrame(cells, CELLS),
        "orders": spark.createDataFrame([("old", "ann", "null", "m", "2024-02-01"), ("kept", "bob", "x", "n", "2024-02-02")],
                                        ORDERS),
        "offsets": spark.createDataFrame([("t", "0", "2")], "topic string, partitionnum string, untiloffset string")}


def counts(cells):
    out = defaultdict(dict)
    for r in cells.collect():
        out[r.rowkey, r.day.isoformat()][r.qualifier] = r.value
    return {key: tuple(v for _, v in sorted(own.items())) for key, own in out.items()}


def test_catch_up_reads_unread_messages_once(spark, tmp_path, archive):
    first = [paid(0, "read", "eve"), paid(1, "old", "eve"), paid(2, "old", "ann"), paid(3, "new", "ann", device="e"),
             paid(4, "bad", "ann", score="0.1")]
    run = lambda rows: counts(catch_up_labels(spark.createDataFrame(rows, MESSAGE_SCHEMA), **archive,
                                              location=str(tmp_path)))
    # Order of the three values: orders, devices, merchants.
    after = {("ann", "2024-03-01"): ("2", "2", "1"), ("bob", "2024-02-02"): ("1", "1", "1")}
    assert run(first) == after
    files = sorted(p for p in tmp_path.rglob("*.parquet"))
    assert run(first) == after
    assert sorted(p for p in tmp_path.rglob("*.parquet")) == files
    saved = sinks.read_in_place(archive["offsets"], f"{tmp_path}/offsets")
    assert [tuple(r) for r in saved.collect()] == [("t", "0", "5")]
    # An order that moves to another identity leaves its old day without cells.
    assert run([*first, paid(5, "kept", "ann")]) == {("ann", "2024-03-01"): ("3", "2", "1")}


@pytest.mark.parametrize("stop_after", [1, 2])
def test_catch_up_after_a_crash(spark, tmp_path, archive, monkeypatch, stop_after):
    rows = [paid(2, "old", "cat"), paid(3, "new", "ann")]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    whole = counts(catch_up_labels(messages, **archive, location=str(tmp_path / "whole")))
    from personae.plans import identity_labels as plans
    done = []

    def merge(*args):
        if len(done) == stop_after:
            raise RuntimeError("stopped by the test")
        done.append(args[1])
        return sinks.merge_in_place(*args)

    monkeypatch.setattr(plans, "merge_in_place", merge)
    with pytest.raises(RuntimeError):
        catch_up_labels(messages, **archive, location=str(tmp_path / "part"))
    monkeypatch.undo()
    assert counts(catch_up_labels(messages, **archive, location=str(tmp_path / "part"))) == whole


def test_catch_up_without_messages_labels_the_stored_orders(spark, tmp_path, archive):
    none = spark.createDataFrame([], MESSAGE_SCHEMA)
    found = counts(catch_up_labels(none, **archive, location=str(tmp_path)))
    assert found == {("ann", "2024-02-01"): ("1", "0", "1"), ("bob", "2024-02-02"): ("1", "1", "1")}


def test_visitor_profiles(spark):
    """Made-up visitors, each known to other tables."""
    clicks = spark.createDataFrame(
        [("a", "2024-01-01", "10:00:00"), ("a", "2024-01-02", "24:00:00"), ("a", "2024-01-01", "09:59:59"),
         ("b", "bad", None), ("", "2024-01-01", "10:00:00"), (None, None, None)], "cookie string, data_date string, time string")
    visits = spark.createDataFrame([("a",), ("c",), ("c",)], "cookie string")
    outcomes = spark.createDataFrame([("a", "checkout", "success"), ("d", "checkout", None)], "id string, event string, result string")
    profiles = spark.createDataFrame(
        [("a", "2024-01-01", {"old": "1"}), ("a", "2024-01-02", {"x": "9", "y": "1"}), ("a", "2024-01-02", {"x": "10", "z": None}),
         ("e", "2024-01-01", None), (None, "2024-01-03", {"x": "1"})], "cookieid string, data_date string, tagsmap map<string,string>")
    updates = spark.createDataFrame([("a", "y", "5", 1), ("a", "y", None, 2), ("f", "n", "", 3), ("g", None, "1", 4)],
                                    "id string, tag string, weight string, seq long")
    got = {tuple(r)[0]: tuple(r)[1:] for r in visitors.visitor_profiles(clicks, visits, outcomes, profiles, updates).collect()}
    none = (0, None, 0, False, {})
    assert got == {
        "a": (3, dt.datetime(2024, 1, 1, 10), 1, True, {"x": "9", "y": None, "z": None}),
        "b": (1, None, 0, False, {}), "c": (0, None, 2, False, {}), "d": none, "e": none,
        "f": (0, None, 0, False, {"n": ""}), "g": none}


def test_monthly_retention(spark):
    days = [(1, "2023-12-31"), (1, "2024-02-01"), (1, "2024-02-01"), (2, "2023-12-01"), (3, "2024-01-31"), (None, "2024-03-01")]
    behavior = spark.createDataFrame(days, "user_id long, date_id string").selectExpr("user_id", "date(date_id) as date_id")
    december, january = dt.date(2023, 12, 1), dt.date(2024, 1, 1)
    assert sorted(map(tuple, trends.monthly_retention(behavior).collect())) == [
        (december, 0, 2, 2, 1.0), (december, 1, 2, 0, 0.0), (december, 2, 2, 1, 0.5), (january, 0, 1, 1, 1.0), (january, 1, 1, 0, 0.0)]
    assert trends.monthly_retention(behavior.where("false")).count() == 0


def test_tag_coverage_changes(spark):
    rows = [("a", "d1", {"x": "1"}), ("a", "d1", {"x": None, "y": "1"}), ("b", "d1", None), ("a", "d3", {"x": "1"}),
            ("b", "d3", {"x": "1"}), ("b", "d4", {}), (None, "d2", {"x": "1"})]
    profiles = spark.createDataFrame(rows, "cookieid string, data_date string, tagsmap map<string,string>")
    assert sorted(map(tuple, trends.tag_coverage_changes(profiles).collect())) == [
        ("d1", "x", 1, 0.5, None), ("d1", "y", 1, 0.5, None), ("d3", "x", 2, 1.0, 0.5), ("d3", "y", 0, 0.0, 0.5), ("d4", "x", 0, 0.0, 1.0)]
    assert trends.tag_coverage_changes(profiles.where("false")).count() == 0
