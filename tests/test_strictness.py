"""Exact decoding, number and time parsing, and stream batches that are empty or replayed.

All messages, log lines and merchants below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from personae.functions.moments import strict_moment
from personae.functions.scores import score_above
from personae.operators import orders as od
from personae.operators import visits
from personae.plans import identity_labels as il
from personae.sources.messages import decode_messages
from personae.streaming import labels as lb
from personae.streaming import orders as st
from personae.streaming.source import MESSAGE_SCHEMA

T0 = dt.datetime(2024, 3, 1, 10)
CELL_SCHEMA = "rowkey string, family string, qualifier string, value string, version_ts timestamp_ntz"


def decode(spark, *values):
    rows = [("t", 0, i, T0, None, v) for i, v in enumerate(values)]
    found = decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("offset").collect()
    return [None if r.corrupt else r.score for r in found]


def test_only_one_whole_object_decodes(spark):
    good = '{"BE_IDCARD":"0.9"}'
    bad = [good + " trailing", good + good, good + "}", good + ',"k":1', good + ',"end":1', f"[{good}]",
           "null", "", "7", "{bad", good[:-1], None]
    assert decode(spark, good, f" {good} ", *bad) == ["0.9", "0.9"] + [None] * len(bad)


def test_numbers_keep_their_text(spark):
    assert decode(
        spark, '{"BE_IDCARD":0.70}', '{"x":{"BE_IDCARD":0.7},"BE_IDCARD" : 0.70 }', '{"BE_IDCARD":"0.70"}',
        '{"BE_IDCARD":1e-3,"MEMO":"say \\"BE_IDCARD\\": 5, then"}', '{"BE_IDCARD":-12.50E+2}',
    ) == ["0.70", "0.70", "0.70", "1e-3", "-12.50E+2"]


def test_text_like_a_number_stays_text(spark):
    assert decode(
        spark, '{"DEVICE_ID":":5,x","BE_IDCARD":0.90}', '{"DEVICE_ID":":7}","BE_IDCARD":0.90}',
        '{"BE_IDCARD":":5,"}', '{"MEMO":"\\\\","BE_IDCARD":1.0}', '{"a":[1,{"b":2.50}],"BE_IDCARD":3.10,"c":-0.0}',
    ) == ["0.90", "0.90", ":5,", "1.0", "3.10"]


@pytest.mark.parametrize("text, above", [
    ("0.7000000000000000000001", True), ("0.70", False), ("0.7", False), (".9", True), ("7e-1", False),
    ("7.1e-1", True), ("0000.71", True), ("0.8\n", False), ("abc", False), ("", False), (".", False),
    ("1e400", True), ("1e-400", False), ("-5", False), ("NaN", False), ("0", False), ("5.", True),
    ("0.69999999999999999999999999999999999999999999", False), ("1e" + "9" * 50, True), (None, False)])
def test_score_is_compared_exactly(spark, text, above):
    row = spark.createDataFrame([(text,)], "s string")
    assert row.select(score_above(F.col("s"), 0.7)).first()[0] is above


def test_line_breaks_are_not_ignored(spark):
    times = [("2024-03-01 09:00:00",), ("2024-03-01 09:00:00\r",), ("2024-03-01 09:00:00\n",)]
    found = spark.createDataFrame(times, "t string").select(strict_moment(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in found] == [True, False, False]
    lines = spark.createDataFrame(
        [(1, "c,view,,2019-01-14,09:00:00\r"), (2, ",,,,\r"), (3, ",,"), (4, "a,,\r")], "line_id long, line string")
    bad = {r.line_id: r.reason for r in visits.malformed_click_lines(lines).collect()}
    assert bad == {1: "bad_time", 2: "bad_time", 3: "empty", 4: "short"}
    tokens = {r.token: r.cnt for r in visits.click_token_counts(lines.where("line_id = 4")).collect()}
    assert tokens == {"a": 1, "": 1, "\r": 1}


def test_first_events_of_a_busy_visitor(spark):
    rows = [(i, "hot", f"e{i}", None, "2019-01-14", f"{i % 24:02}:00:00") for i in range(2000)]
    rows += [(5000, "one", "open", None, None, None)]
    clicks = spark.createDataFrame(rows, "seq long, cookie string, event string, ispaid string, "
                                         "data_date string, time string")
    found = {r.cookie_id: tuple(r)[1:] for r in visits.first_events(clicks).collect()}
    assert found == {"hot": ("e0", "e24", "e48"), "one": ("open", None, None)}


def merchants(spark, path, code):
    cells = [("m", "info", q, v, T0) for q, v in (("oid_traderno", "m"), ("industry_category_code", code))]
    spark.createDataFrame(cells, CELL_SCHEMA).write.mode("overwrite").parquet(path)


def order(spark, number, day, score="0.9"):
    value = json.dumps({"OID_AUTHORDER": "o", "NO_IDCARD": "p", "BE_IDCARD": score, "OID_TRADERNO": "m"})
    return spark.createDataFrame([("t", 0, number, dt.datetime(2024, 3, day), None, value)], MESSAGE_SCHEMA)


def process(spark, cells, tmp_path, *batches):
    """Screen the batches as one stream would, run the queries behind it, and compare labels with orders."""
    paths = st.OrderPaths(str(tmp_path / "out"))
    st.begin(spark, paths)
    for batch_id, batch in batches:
        st.accept_batch(batch, batch_id, cells, paths)
    st.run([lambda t, query=query: query(spark, paths, t) for query in (st.track, lb.count, lb.publish)],
           {"availableNow": True})
    found = {tuple(r) for r in lb.published_cells(spark, paths).collect()}
    assert found == {tuple(r) for r in od.metrics_to_cells(od.daily_identity_metrics(
        st.order_table(spark, paths))).collect()}
    return found


def test_batches_without_orders(spark, tmp_path):
    cells = str(tmp_path / "merchants")
    merchants(spark, cells, "A01001")
    none = spark.createDataFrame([], MESSAGE_SCHEMA)
    assert not process(spark, cells, tmp_path, (0, none), (1, order(spark, 1, 1, score="0.1")))
    assert len(process(spark, cells, tmp_path, (2, order(spark, 2, 1)), (3, none))) == 3


def test_replay_after_a_merchant_change(spark, tmp_path):
    """A batch that is repeated keeps its verdicts, in every output."""
    cells = str(tmp_path / "merchants")
    merchants(spark, cells, "A01001")
    process(spark, cells, tmp_path, (0, order(spark, 1, 1)), (1, order(spark, 2, 2)))
    merchants(spark, cells, "B00000")
    found = process(spark, cells, tmp_path, (1, order(spark, 2, 2)), (2, order(spark, 3, 3)))
    assert {str(c[4]) for c in found} == {"2024-03-02"}
    rejected = st.screened_records(spark, st.OrderPaths(str(tmp_path / "out")), "rejected")
    assert [r.offset for r in rejected.collect()] == [3]


def test_nothing_rejected(spark, tmp_path):
    merchants(spark, str(tmp_path / "merchant_cells.parquet"), "A01001")
    order(spark, 1, 1).write.parquet(str(tmp_path / "auth_messages.parquet"))
    assert il.rejected_messages(spark, str(tmp_path)).count() == 0
