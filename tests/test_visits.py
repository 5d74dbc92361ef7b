"""Visit summaries on a small click log covering ties, midnight and bad times."""

from __future__ import annotations

import pytest

from personae.operators import outcomes as oc
from personae.operators import visits as vs
from personae.sources.clicklog import parse_click_lines

LINES = [
    "c1,pay,1,2024-03-01,09:02:00",
    "c1,open,NULL,2024-03-01,09:00:00",
    "c1,view,NULL,2024-03-01,09:00:00",
    "c2,open,0,2024-03-01,23:59:50",
    "c2,exit,NULL,2024-03-02,00:00:10",
    "c3,open,NULL,2024-03-01,bad",
    ",view,NULL,2024-03-01,10:00:00",
    "c4",
    ",,,,",
    "",
    "c5,view,,2024-03-01,9:5:3,extra,fields",
]


@pytest.fixture()
def log(spark):
    return spark.createDataFrame(list(enumerate(LINES, start=1)), "line_id bigint, line string")


@pytest.fixture()
def clicks(log):
    return parse_click_lines(log)


def by_cookie(df):
    return {r.cookie_id: r for r in df.collect()}


def test_parse_pads_and_ignores(clicks):
    rows = {r.seq: r for r in clicks.collect()}
    assert tuple(rows[8])[1:] == ("c4", None, None, None, None)
    assert tuple(rows[9])[1:] == ("", "", "", "", "")
    assert tuple(rows[10])[1:] == ("", None, None, None, None)
    assert rows[11].time == "9:5:3"


def test_first_visit_summary(clicks):
    got = by_cookie(vs.first_visit_summary(clicks))
    assert set(got) == {"c1", "c2", "c3", "c4", "c5"}
    c1, c2, c3 = got["c1"], got["c2"], got["c3"]
    assert (c1.start_event, c1.end_event, c1.ordered, c1.visit_num, c1.duration_s) == (
        "open", "pay", 0, 3, 120)
    assert (c2.start_event, c2.end_event, c2.ordered, c2.visit_num, c2.duration_s) == (
        "open", "exit", 1, 2, 20)
    assert (c3.start_event, c3.end_event, c3.ordered, c3.visit_num, c3.duration_s) == (
        "open", "open", 0, 1, 0)
    assert c2.path == "(open,0,2024-03-01,23:59:50)(exit,NULL,2024-03-02,00:00:10)"
    assert got["c4"].path == "(null,null,null,null)"


def test_parts_agree_with_summary(clicks):
    summary = by_cookie(vs.first_visit_summary(clicks))
    for part, cols in [(vs.session_entry_exit, ("entry_date", "start_time", "end_time",
                                                 "start_event", "end_event")),
                       (vs.session_order_flag, ("ordered",)),
                       (vs.session_depth, ("visit_num",)),
                       (vs.session_duration, ("duration_s",)),
                       (vs.session_path, ("path",))]:
        for cookie, row in by_cookie(part(clicks)).items():
            assert tuple(row[c] for c in cols) == tuple(summary[cookie][c] for c in cols)


def test_any_scope_and_first_events(clicks):
    anyflag = by_cookie(vs.session_order_flag_any(clicks))
    assert anyflag["c1"].ordered == 1 and anyflag["c3"].ordered == 0
    assert anyflag["c5"].ordered == 1
    first = by_cookie(vs.first_events(clicks))
    assert tuple(first["c1"])[1:] == ("open", "view", "pay")
    assert tuple(first["c3"])[1:] == ("open", None, None)


def test_result_ignores_input_order(spark, log):
    shuffled = parse_click_lines(log.orderBy("line").repartition(3))
    assert sorted(vs.first_visit_summary(shuffled).collect()) == sorted(
        vs.first_visit_summary(parse_click_lines(log)).collect())


def test_depth_law(clicks):
    total = sum(r.visit_num for r in vs.session_depth(clicks).collect())
    assert total == clicks.where("cookie <> ''").count()


def test_daily_summary_splits_days(clicks):
    rows = {(r.cookie_id, r.data_date): r for r in vs.daily_visit_summary(clicks).collect()}
    assert rows[("c2", "2024-03-01")].visit_num == 1
    assert rows[("c2", "2024-03-02")].start_event == "exit"


def test_malformed_reasons(log):
    got = {r.line_id: r.reason for r in vs.malformed_click_lines(log).collect()}
    assert got == {6: "bad_time", 8: "short", 9: "empty", 10: "empty", 11: "long"}


def test_token_counts(spark):
    log = spark.createDataFrame([(1, "a,,b,,"), (2, ",,"), (3, "a")], "line_id bigint, line string")
    got = {r.token: r.cnt for r in vs.click_token_counts(log).collect()}
    assert got == {"a": 2, "": 1, "b": 1}


def test_conversion_flag(spark):
    outcomes = spark.createDataFrame(
        [("x", "checkout", "success"), ("y", "checkout", "fail"), ("y", "login", "success"),
         ("z", "checkout", "SUCCESS"), (None, "checkout", "success")],
        "id string, event string, result string")
    got = {r.id: r.converted for r in oc.conversion_flag(outcomes).collect()}
    assert got == {"x": True, "y": False, "z": False}


def test_visit_rollup(spark):
    visits = spark.createDataFrame(
        [("k", "b", "2019-01-01 10:00:05", "2019-01-01 10:00:09", 2),
         ("k", "a", "2019-01-01 10:00:00", None, 1),
         ("k", "c", "2019/01/01 10:00:00", "2019-01-01 10:01:00", 3)],
        "cookie string, event string, start_time string, end_time string, seq bigint")
    row = oc.visit_rollup(visits).first()
    assert (row.events, row.duration_s) == ("abc", 60)
    assert row.ends == "2019-01-01 10:00:092019-01-01 10:01:00"
    steps = oc.page_visit_steps(visits).orderBy("seq").collect()
    assert [x.event for x in steps] == ["a", "b", "c"]
    assert "".join(x.end_time or "" for x in steps) == row.ends
    assert [tuple(x) for x in oc.page_visit_durations(visits).collect()] == [("k", 60)]


def _brute_force(lines):
    """Plain-Python visit summary: sort each cookie's clicks and walk them."""
    visits = {}
    for seq, line in lines:
        parts = line.split(",")
        fields = (parts + [None] * 5)[:5]
        cookie, event, ispaid, day, time = fields
        if cookie:
            visits.setdefault(cookie, []).append((day, time, seq, event, ispaid))
    key = lambda c: tuple((x is not None, x) for x in c[:3])  # missing fields first
    out = {}
    for cookie, clicks in visits.items():
        clicks.sort(key=key)
        path = "".join("(" + ",".join("null" if v is None else v for v in (e, p, d, t)) + ")"
                       for d, t, _, e, p in clicks)
        moments = [m for m in (python_moment(d, t) for d, t, *_ in clicks) if m]
        seconds = int((max(moments) - min(moments)).total_seconds()) if moments else 0
        first, last = clicks[0], clicks[-1]
        ordered = 0 if first[4] is None or first[4] == "NULL" else 1
        out[cookie] = (path, first[0], first[1], last[1], first[3], last[3], ordered,
                       len(clicks), seconds)
    return out


def python_moment(day, time):
    import datetime as dt
    import re
    text = f"{day} {time}" if day is not None and time is not None else None
    if text is None or not re.fullmatch(
            r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def test_summary_matches_brute_force_with_hot_cookie(spark):
    import random
    rng = random.Random(7)
    lines = []
    for seq in range(3000):
        cookie = "hot" if seq % 3 == 0 else f"c{rng.randrange(400)}"
        day = f"2019-01-{rng.randrange(14, 21):02d}"
        time = f"{rng.randrange(24):02d}:{rng.randrange(60):02d}:{rng.randrange(60):02d}"
        event = rng.choice(["open", "view", "pay", "VIEW", " cart", "退出"])
        ispaid = rng.choice(["NULL", "1", "0", ""])
        odd = rng.random()
        if odd < 0.02:
            time = rng.choice(["bad", "24:00:61", "", "9:5:3"])
        line = f"{cookie},{event},{ispaid},{day},{time}"
        if 0.02 <= odd < 0.03:
            line = f"{cookie},{event}"
        elif 0.03 <= odd < 0.04:
            line += ",extra," + "x" * 50
        lines.append((seq, line))
    lines += [(3000 + i, line) for i, (_, line) in enumerate(lines[:30])]  # repeated lines
    log = spark.createDataFrame(lines, "line_id bigint, line string").repartition(7)
    got = {r.cookie_id: tuple(r)[1:] for r in vs.first_visit_summary(parse_click_lines(log)).collect()}
    assert got == _brute_force(lines)


def test_outcome_groups_keep_repeats_and_count_null_ids(spark):
    outcomes = spark.createDataFrame(
        [("b", "checkout", "success"), ("a", "checkout", "success"), ("b", "checkout", "success"),
         (None, "checkout", "success"), (None, None, None)],
        "id string, event string, result string")
    got = {(r.event, r.result): (r.ids, r.n) for r in oc.outcome_groups(outcomes).collect()}
    assert got == {("checkout", "success"): (["a", "b", "b"], 4), (None, None): ([], 1)}
    assert oc.outcome_groups(outcomes).schema.simpleString() == \
        "struct<event:string,result:string,ids:array<string>,n:bigint>"
