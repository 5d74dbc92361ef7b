"""Message decoding, filters and the streaming label job on a small topic.

All messages, identities, merchants and devices below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from personae.operators import messages as mg
from personae.operators import orders as od
from personae.sources.messages import decode_messages
from personae.streaming import labels as lb
from personae.streaming import orders as st
from personae.streaming.source import MESSAGE_SCHEMA, read_message_stream

NOW = {"availableNow": True}
T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def payload(order=None, identity=None, score=None, merchant=None, device=None):
    fields = {"OID_AUTHORDER": order, "NO_IDCARD": identity, "BE_IDCARD": score,
              "OID_TRADERNO": merchant, "DEVICE_ID": device}
    return json.dumps({k: v for k, v in fields.items() if v is not None})


# (batch, offset, payload) of a one-partition topic.
TOPIC = [
    (0, 0, payload("o1", "p", "0.9", "m1", "d1")),
    (0, 1, payload("o2", "p", "0.8", "m2", "d2")),
    (0, 2, payload("o3", "p", "0.71", "m1")),
    (0, 3, payload("o4", "q", "0.70", "m1", "d3")),
    (0, 4, payload("o5", "q", "0.9", "m9", "d3")),
    (1, 5, payload("o2", "q", "0.9", "m1", "d3")),
    (1, 6, payload("o6", None, "0.9", "m1", "d1")),
    (1, 7, payload(None, "q", "0.9", "m1", "d4")),
    (1, 8, "{bad"),
]


def messages(spark, batches=(0, 1)):
    rows = [("t", 0, off, T0 + dt.timedelta(seconds=off), None, value)
            for b, off, value in TOPIC if b in batches]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


@pytest.fixture()
def merchant_cells(spark, tmp_path):
    ts = dt.datetime(2024, 1, 1)
    rows = [(m, "info", q, v, ts) for m, code in (("m1", "A01001"), ("m2", "A06007"),
                                                  ("m9", "B00000"))
            for q, v in (("oid_traderno", m), ("industry_category_code", code))]
    rows.append(("m2", "info", "industry_category_code", "a06007", ts - dt.timedelta(days=1)))
    path = str(tmp_path / "merchants")
    spark.createDataFrame(rows, "rowkey string, family string, qualifier string, value string, "
                                "version_ts timestamp_ntz").write.parquet(path)
    return path


def counts(cells):
    out = {}
    for r in cells.collect():
        out.setdefault(r.rowkey, {})[r.qualifier] = int(r.value)
    return {k: (v[od.METRIC_ORDERS], v[od.METRIC_DEVICES], v[od.METRIC_MERCHANTS])
            for k, v in out.items()}


def test_decode(spark):
    raw = spark.createDataFrame(
        [("t", 0, 0, T0, None, '{"BE_IDCARD":0.70,"NO_IDCARD":"null","DEVICE_ID":""}'),
         ("t", 0, 1, T0, None, "null"), ("t", 0, 2, T0, None, ""),
         ("t", 0, 3, T0, None, '{"OID_AUTHORDER":"x"'), ("t", 0, 4, T0, None, "[1]"),
         ("t", 0, 5, T0, None, '{"X":{"BE_IDCARD":1},"BE_IDCARD":"0.9","DEVICE_ID":1e-3}')],
        MESSAGE_SCHEMA)
    rows = {r.offset: r for r in decode_messages(raw).collect()}
    assert (rows[0].score, rows[0].identity, rows[0].device, rows[0].corrupt) == (
        "0.70", None, "", False)
    assert all(rows[i].corrupt and rows[i].order_id is None for i in (1, 2, 3, 4))
    assert (rows[5].score, rows[5].device, rows[5].corrupt) == ("0.9", "1e-3", False)


def test_score_tests(spark):
    scores = ["0.70", "0.8", "abc", "1e-3", ".9", "0.7", "0.65", "7e-1", "NaN", "0.7000001"]
    raw = spark.createDataFrame(
        [("t", 0, i, T0, None, payload("o", "p", s, "m1")) for i, s in enumerate(scores)],
        MESSAGE_SCHEMA)
    decoded = decode_messages(raw)
    numeric = {r.score for r in mg.confident(decoded).collect()}
    lexical = {r.score for r in mg.confident(decoded, lexical=True).collect()}
    assert numeric == {"0.8", ".9", "0.7000001"}
    assert lexical == {"0.70", "0.8", "abc", "1e-3", "7e-1", "NaN", "0.7000001"}


def test_allowlist_uses_latest_code(spark, merchant_cells):
    allow = mg.merchant_allowlist(spark.read.parquet(merchant_cells))
    assert {r.oid_traderno for r in allow.collect()} == {"m1", "m2"}


def test_batch_job(spark, merchant_cells):
    decoded = decode_messages(messages(spark))
    allow = mg.merchant_allowlist(spark.read.parquet(merchant_cells))
    latest = {r.order_id: r for r in mg.latest_orders(
        mg.allowed_merchant_messages(decoded, allow)).collect()}
    assert set(latest) == {"o1", "o2", "o3"} and latest["o2"].identity == "q"
    rejected = {r.offset: r.reason for r in mg.rejected_messages(decoded, allow).collect()}
    assert rejected == {3: "low_score", 4: "merchant_not_allowed", 6: "no_identity",
                        7: "no_order_id", 8: "corrupt"}


def run(spark, merchant_cells, tmp_path, *batches, stored=None, files_per_trigger=None):
    """Let more message batches arrive, one file each, and process what is new."""
    incoming = str(tmp_path / "incoming")
    for batch in batches:
        batch.coalesce(1).write.mode("append").parquet(incoming)
    stream = read_message_stream(spark, "parquet", incoming, files_per_trigger=1)
    return lb.run_label_stream(stream, merchant_cells, stored, str(tmp_path / "out"), NOW, files_per_trigger)


def test_stream_batches_restart_and_replay(spark, merchant_cells, tmp_path):
    paths = run(spark, merchant_cells, tmp_path, messages(spark, (0,)))
    assert counts(lb.published_cells(spark, paths)) == {"p": (3, 2, 2)}
    assert st.read_positions(spark, paths).first().untiloffset == 5

    run(spark, merchant_cells, tmp_path, messages(spark, (1,)))
    after = counts(lb.published_cells(spark, paths))
    assert after == {"p": (2, 1, 1), "q": (1, 1, 1)}
    assert st.read_positions(spark, paths).first().untiloffset == 9

    st.accept_batch(messages(spark, (1,)), 1, merchant_cells, paths)
    run(spark, merchant_cells, tmp_path)
    assert counts(lb.published_cells(spark, paths)) == after
    orders = {r.order_id: r.identity for r in st.latest_orders(spark, paths).collect()}
    assert orders == {"o1": "p", "o2": "q", "o3": "p"}


def test_stream_equals_batch_on_tables(spark, sf001, tmp_path):
    from personae.plans import identity_labels as il
    from personae.sources.tables import read_table, table_path
    archive = read_table(spark, sf001, "auth_messages")
    paths = run(spark, table_path(sf001, "merchant_cells"), tmp_path,
                *[archive.where(F.col("offset") % 3 == part) for part in range(3)],
                stored=read_table(spark, sf001, "order_snapshot"))
    got = sorted(lb.published_cells(spark, paths).collect())
    assert got == sorted(il.identity_metric_cells(spark, sf001).collect())
    merged = il.order_state_merge(spark, sf001)
    assert sorted(st.order_table(spark, paths).collect()) == sorted(merged.collect())


def test_day_that_loses_every_order_loses_its_cells(spark, merchant_cells, tmp_path):
    value = payload("o1", "p", "0.9", "m1", "d1")
    batches = [spark.createDataFrame([("t", 0, day, dt.datetime(2024, 3, day, 10), None, value)], MESSAGE_SCHEMA)
               for day in (1, 2)]
    cells = lb.published_cells(spark, run(spark, merchant_cells, tmp_path, *batches)).collect()
    assert {str(r.day) for r in cells} == {"2024-03-02"} and len(cells) == 3


def test_dimension_change_is_seen_by_the_next_batch(spark, merchant_cells, tmp_path):
    one = lambda offset, value: spark.createDataFrame(
        [("t", 0, offset, T0, None, payload(f"o{offset}", "p", "0.9", "m2", value))], MESSAGE_SCHEMA)
    run(spark, merchant_cells, tmp_path, one(0, "d1"))
    # The merchant's code changes between the two batches.
    spark.createDataFrame([("m2", "info", "industry_category_code", "B00000",
                            dt.datetime(2024, 6, 1))],
                          "rowkey string, family string, qualifier string, value string, "
                          "version_ts timestamp_ntz").write.mode("append").parquet(merchant_cells)
    paths = run(spark, merchant_cells, tmp_path, one(1, "d2"))
    passed = {r.order_id for r in st.allowed_merchant_records(spark, paths).collect()}
    assert passed == {"o0"}
    rejected = {r.offset: r.reason for r in st.screened_records(spark, paths, "rejected").collect()}
    assert rejected == {1: "merchant_not_allowed"}


def test_random_batch_splits_give_the_batch_result(spark, merchant_cells, tmp_path):
    import random
    from personae.operators import orders as orders_op
    rng = random.Random(11)
    rows = []
    for off in range(80):
        stamp = T0 + dt.timedelta(hours=rng.randrange(48), seconds=rng.randrange(60))
        rows.append(("t", off % 2, off, stamp, None,
                     payload(f"o{rng.randrange(12)}", rng.choice(["p", "q", "r"]),
                             rng.choice(["0.9", "0.95", "0.5"]), rng.choice(["m1", "m2", "m9"]),
                             rng.choice(["d1", "d2", None]))))
    messages_df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    allow = mg.merchant_allowlist(spark.read.parquet(merchant_cells))
    latest = mg.latest_orders(mg.allowed_merchant_messages(decode_messages(messages_df), allow))
    want_orders = {(r.order_id, r.identity, r.device, r.merchant, str(r.day))
                   for r in latest.collect()}
    want_cells = sorted(tuple(r) for r in orders_op.metrics_to_cells(
        orders_op.daily_identity_metrics(orders_op.order_updates(latest))).collect())
    for split in range(2):
        bounds = [0, *sorted(rng.sample(range(1, 80), 2)), 80]
        parts = [messages_df.where((F.col("offset") >= a) & (F.col("offset") < b)) for a, b in zip(bounds, bounds[1:])]
        paths = run(spark, merchant_cells, tmp_path / f"split{split}", *parts, files_per_trigger=split + 1)
        got_orders = {(r.order_id, r.identity, r.device, r.merchant, str(r.day))
                      for r in st.latest_orders(spark, paths).collect()}
        assert got_orders == want_orders
        got_cells = sorted(tuple(r) for r in lb.published_cells(spark, paths).collect())
        assert got_cells == want_cells
        assert st.read_positions(spark, paths).count() == 2


def test_stream_options():
    from personae.streaming.source import stream_options
    kafka = stream_options("kafka", {"subscribe": "t"}, topic_partitions=16)
    assert kafka == {"subscribe": "t", "startingOffsets": "earliest",
                     "maxOffsetsPerTrigger": "16000"}
    assert stream_options("kafka", {"startingOffsets": "latest"})["startingOffsets"] == "latest"
    assert stream_options("parquet", files_per_trigger=1) == {"maxFilesPerTrigger": "1"}
