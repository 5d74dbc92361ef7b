"""Jobs that run again on the tables they left, and long forms of growing values."""

from __future__ import annotations

import pytest

from personae.operators import outcomes, visits
from personae.plans import first_visit, identity_labels
from personae.sinks.tables import merge_in_place
from personae.sources.clicklog import parse_click_lines, read_lines
from personae.sources.tables import read_table


def test_merge_continues_from_the_last_run(spark, tmp_path):
    start = spark.createDataFrame([("a", 1)], "k string, n int")
    place = str(tmp_path / "table")
    for run in (2, 3, 4):
        more = spark.createDataFrame([("b", run)], "k string, n int")
        found = merge_in_place(start, place, lambda stored: stored.unionByName(more))
        assert sorted(map(tuple, found.collect())) == [("a", 1), *(("b", i) for i in range(2, run + 1))]


def test_failed_merge_leaves_the_table(spark, tmp_path):
    start = spark.createDataFrame([(1,)], "n int")
    place = str(tmp_path / "table")
    merge_in_place(start, place, lambda stored: stored)
    with pytest.raises(Exception, match="stop here"):
        merge_in_place(start, place, lambda stored: stored.selectExpr("cast(raise_error('stop here') as int) as n"))
    assert [r.n for r in merge_in_place(start, place, lambda stored: stored).collect()] == [1]


@pytest.mark.parametrize("job", [identity_labels.order_state_merge, identity_labels.saved_offsets_merge])
def test_merging_again_changes_nothing(spark, sf0001, tmp_path, job):
    first = sorted(job(spark, sf0001, str(tmp_path / "table")).collect())
    assert first and sorted(job(spark, sf0001, str(tmp_path / "table")).collect()) == first


def test_backfill_clears_a_day_without_orders(spark, sf0001, tmp_path):
    columns = "OID_AUTHORDER string, NO_IDCARD string, DEVICE_ID string, OID_TRADERNO string, DATADATE string"
    orders = [("o1", "i1", "null", "m1", "2019-03-01"), ("o2", "i1", "d1", "m1", "2019-03-02")]
    messages = read_table(spark, sf0001, "auth_messages").limit(0)
    merchants = read_table(spark, sf0001, "merchant_cells")
    for rows, days in ((orders, {"2019-03-01", "2019-03-02"}), (orders[1:], {"2019-03-02"}), ([], set())):
        cells = identity_labels.backfill_labels(
            messages, merchants, spark.createDataFrame(rows, columns), str(tmp_path))
        assert {str(r.day) for r in cells.collect()} == days


def test_text_lines_follow_file_names(spark, tmp_path):
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "a.txt").write_text("c1,open,NULL,2024-03-01,09:00:00\n")
    longer = ["c1,pay,1,2024-03-01,09:00:00"] * 40 + ["c1,exit,NULL,2024-03-01,09:00:00"]
    (tmp_path / "log" / "b.txt").write_text("\n".join(longer) + "\n")
    lines = read_lines(spark, str(tmp_path / "log")).orderBy("line_id").collect()
    assert [r.line_id for r in lines] == list(range(42))
    assert [r.line.split(",")[1] for r in lines] == ["open", *["pay"] * 40, "exit"]
    for _ in range(2):
        out = first_visit.summarise_click_log(spark, str(tmp_path / "log"), str(tmp_path / "out")).collect()
        assert [tuple(r) for r in out] == [
            ("c1", "2024-03-01", "09:00:00", "09:00:00", "open", "exit", 0, 42, 0)]


def test_long_forms_with_a_hot_key(spark):
    # Every third line is the crawler's; one has no time and so comes first.
    lines = [(i, f"{'bot' if i % 3 == 0 else f'c{i}'},view,0,2024-03-01,10:{i % 60:02}:00") for i in range(300)]
    clicks = parse_click_lines(spark.createDataFrame([*lines, (300, "bot,odd,0,2024-03-01"), (301, ",x")],
                                                     "line_id long, line string"))
    steps = visits.session_steps(clicks)
    assert steps.count() == 301
    ordered = steps.where("cookie_id = 'bot'").orderBy("data_date", "time", "seq").collect()
    assert ordered[0].piece == "(odd,0,2024-03-01,null)"
    path = visits.session_path(clicks).where("cookie_id = 'bot'").first().path
    assert "".join(r.piece for r in ordered) == path
    bot = visits.visit_overview(clicks).where("cookie_id = 'bot'").first()
    assert (bot.start_event, bot.end_event, bot.ordered, bot.visit_num, bot.duration_s) == ("odd", "view", 1, 101, 3420)
    rows = [("pay", "fail", "bot")] * 100 + [("pay", None, None), ("pay", "fail", "c1")]
    members = outcomes.outcome_members(spark.createDataFrame(rows, "event string, result string, id string"))
    assert {tuple(r) for r in members.collect()} == {
        ("pay", "fail", "bot", 100), ("pay", None, None, 1), ("pay", "fail", "c1", 1)}
