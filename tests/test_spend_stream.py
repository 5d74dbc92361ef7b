"""The spend stream on small made-up messages: re-sent orders, replays and restarts."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

import pytest

from personae.operators.messages import allowlist_for, merchant_allowlist
from personae.streaming import orders as st
from personae.streaming.orders import latest_orders
from personae.streaming.source import MESSAGE_SCHEMA
from personae.streaming.spend import identity_spend, run_spend_stream

NOW = {"availableNow": True}
T0 = dt.datetime(2024, 3, 1, 23, 0)
CELLS = "rowkey string, family string, qualifier string, value string, version_ts timestamp_ntz"


def message(offset, order, identity, amount=None, hours=0, merchant="m", score="0.9"):
    payload = {"OID_AUTHORDER": order, "NO_IDCARD": identity, "BE_IDCARD": score, "OID_TRADERNO": merchant}
    if amount is not None:
        payload["TRANS_AMT"] = amount
    return ("t", 0, offset, T0 + dt.timedelta(hours=hours, seconds=offset), None, json.dumps(payload))


MESSAGES = [
    message(0, "a", "ann", "10.50"), message(1, "b", "ann", 2), message(2, "c", "", "1.234"),
    message(3, "d", "bob", "-3.5"), message(4, "a", "bob", "7.25"), message(5, "b", "ann", "99", hours=2),
    message(6, "e", "eve", "5"), message(7, "e", "eve", None), message(8, "f", "ann", "8", merchant="other"),
    message(9, "g", "ann", "8", score="0.7"), message(10, "h", "ann", " 4"), message(11, "i", "ann", "9" * 18 + ".99"),
    ("t", 0, 12, T0, None, "{bad"), message(13, "j", "cat", "1"), message(14, "j", "dan", "1"),
]
DAY1, DAY2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
SPEND = {("ann", DAY1, Decimal("999999999999999999.99"), 1), ("ann", DAY2, Decimal(99), 0), ("", DAY1, Decimal(0), 1),
         ("bob", DAY1, Decimal("3.75"), 0), ("eve", DAY1, Decimal(0), 1), ("dan", DAY1, Decimal(1), 0)}


@pytest.fixture
def merchants(spark, tmp_path):
    cells = [("m", "info", "oid_traderno", "m", T0), ("m", "info", "industry_category_code", "A01001", T0)]
    spark.createDataFrame(cells, CELLS).write.parquet(str(tmp_path / "merchants"))
    return str(tmp_path / "merchants")


@pytest.mark.parametrize("seed", [0, 1])
def test_spend_does_not_depend_on_batches(spark, tmp_path, merchants, seed):
    """Messages arrive in any order, some twice, over several runs of the job."""
    rng = random.Random(seed)
    rows = MESSAGES + rng.sample(MESSAGES, 6)
    rng.shuffle(rows)
    folder, out = str(tmp_path / "incoming"), str(tmp_path / "out")
    for part in (rows[:9], rows[9:]):
        for some in (part[:4], part[4:]):
            spark.createDataFrame(some, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
        paths = run_spend_stream(stream, merchants, out, NOW, files_per_trigger=2)
    assert {tuple(r) for r in identity_spend(spark, paths).collect()} == SPEND
    orders = {r.order_id: (r.identity, r.day) for r in latest_orders(spark, paths).collect()}
    assert orders == {"a": ("bob", DAY1), "b": ("ann", DAY2), "c": ("", DAY1), "d": ("bob", DAY1), "e": ("eve", DAY1),
                      "h": ("ann", DAY1), "i": ("ann", DAY1), "j": ("dan", DAY1)}
    before = spark.read.parquet(paths.changes).count()
    assert {tuple(r) for r in identity_spend(spark, run_spend_stream(stream, merchants, out, NOW)).collect()} == SPEND
    assert spark.read.parquet(paths.changes).count() == before


def test_several_streams_share_the_messages(spark, tmp_path, merchants):
    """Streams side by side give what one gives, also when the job is started again with more messages."""
    folders, out = [str(tmp_path / f"incoming{i}") for i in range(3)], str(tmp_path / "out")
    for part in (MESSAGES[:8], MESSAGES[8:]):
        for i, folder in enumerate(folders):
            spark.createDataFrame(part[i::3], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        streams = [spark.readStream.schema(MESSAGE_SCHEMA).parquet(folder) for folder in folders]
        paths = run_spend_stream(streams, merchants, out, NOW)
    assert {tuple(r) for r in identity_spend(spark, paths).collect()} == SPEND
    assert spark.read.parquet(paths.at("screened")).count() == len(MESSAGES)


def test_allowlist_of_a_batch_is_that_of_the_dimension(spark):
    """Merchant ids that moved to other rows, and codes that changed, count with their latest values."""
    later = T0 + dt.timedelta(hours=1)
    values = [("1", "oid_traderno", "m", T0), ("1", "oid_traderno", "n", later), ("1", "industry_category_code", "A01001", T0),
              ("2", "oid_traderno", "m", T0), ("2", "industry_category_code", "A01001", T0),
              ("2", "industry_category_code", "B1", later), ("3", "oid_traderno", "o", T0),
              ("3", "industry_category_code", "A01003", T0), ("4", "oid_traderno", "p", T0),
              ("4", "industry_category_code", "A01003", T0)]
    cells = spark.createDataFrame([(key, "info", *rest) for key, *rest in values], CELLS)
    batch = spark.createDataFrame([("m",), ("n",), ("o",), ("o",), (None,)], "merchant string")
    known = {r.oid_traderno for r in merchant_allowlist(cells).collect()}
    assert known == {"n", "o", "p"}
    assert {r.oid_traderno for r in allowlist_for(batch, cells).collect()} == {"n", "o"}


def test_orders_share_state_entries(spark, tmp_path, merchants, monkeypatch):
    """State entries do not grow in number with the orders, and each order keeps its own latest version."""
    monkeypatch.setattr(st, "SHARES", 2)
    paths = st.OrderPaths(str(tmp_path / "out"))
    st.begin(spark, paths)
    for batch_id, rows in enumerate((MESSAGES[4:], MESSAGES[:6])):
        st.accept_batch(spark.createDataFrame(rows, MESSAGE_SCHEMA), batch_id, merchants, paths)
        query = st.track(spark, paths, NOW)
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numRowsTotal <= 2
    assert {r.order_id: r.identity for r in latest_orders(spark, paths).collect()} == {
        "a": "bob", "b": "ann", "c": "", "d": "bob", "e": "eve", "h": "ann", "i": "ann", "j": "dan"}
