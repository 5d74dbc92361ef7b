"""Column helpers against plain-Python versions of the same rules, on generated inputs."""

from __future__ import annotations

import datetime as dt
import decimal
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from personae.functions.moments import strict_moment
from personae.functions.scores import score_above
from personae.functions.tagmaps import render_map

SHAPE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]")


def python_moment(text):
    if text is None or not SHAPE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def python_score(text, threshold=decimal.Decimal("0.7")):
    if text is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?",
                                        text):
        return False
    return decimal.Decimal(text) > threshold


def python_render(m):
    if m is None:
        return "NULL"
    items = sorted(m.items(), key=lambda kv: kv[0].encode())
    return "{" + ",".join(f"'{k}':'{'null' if v is None else v}'" for k, v in items) + "}"


moments = st.one_of(
    st.builds(lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
              st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
              st.integers(0, 25), st.integers(0, 61), st.integers(0, 61)),
    st.text(alphabet="0123456789-: /", max_size=20), st.none())

scores = st.one_of(
    st.decimals(min_value=-2, max_value=2, allow_nan=False, places=4).map(str),
    st.sampled_from(["0.70", "0.7", ".9", "7e-1", "1e-3", "abc", "", "NaN", "Infinity", "0.7000"]),
    st.floats(min_value=0, max_value=1, allow_nan=False).map(repr), st.none())

maps = st.one_of(st.none(), st.dictionaries(
    st.text(alphabet="ab9Z_é", min_size=1, max_size=3),
    st.one_of(st.none(), st.text(alphabet="01.x", max_size=3)), max_size=5))


@settings(max_examples=40, deadline=None)
@given(st.lists(moments, min_size=1, max_size=30))
def test_strict_moment(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.m for r in df.select(strict_moment(F.col("t")).alias("m")).collect()]
    assert got == [python_moment(t) for t in texts]


@settings(max_examples=40, deadline=None)
@given(st.lists(scores, min_size=1, max_size=30))
def test_score_above(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.ok for r in df.select(score_above(F.col("s"), 0.7).alias("ok")).collect()]
    assert got == [python_score(t) for t in texts]


@settings(max_examples=30, deadline=None)
@given(st.lists(maps, min_size=1, max_size=10))
def test_render_map(spark, values):
    df = spark.createDataFrame([(m,) for m in values], "m map<string,string>")
    got = [r.t for r in df.select(render_map(F.col("m")).alias("t")).collect()]
    assert got == [python_render(m) for m in values]


def python_invert(m):
    if m is None:
        return None
    out = {}
    for k, v in m.items():
        if v is not None and (v not in out or k.encode() > out[v].encode()):
            out[v] = k
    return out


def python_split(m):
    if m is None:
        return (None, None)
    items = sorted(m.items(), key=lambda kv: kv[0].encode())
    return (":".join(k for k, _ in items),
            ":".join("-999999" if v is None or v == "" else v for _, v in items))


@settings(max_examples=30, deadline=None)
@given(st.lists(maps, min_size=1, max_size=10))
def test_invert_and_split(spark, values):
    from personae.operators.profiles import invert_tag_maps, split_tag_columns
    df = spark.createDataFrame([(str(i), "d", m) for i, m in enumerate(values)],
                               "cookieid string, data_date string, tagsmap map<string,string>")
    inverted = {r.cookieid: r.inverted for r in invert_tag_maps(df).collect()}
    split = {r.cookieid: (r.tag_ids, r.tag_weights) for r in split_tag_columns(df).collect()}
    for i, m in enumerate(values):
        assert inverted[str(i)] == python_invert(m)
        assert split[str(i)] == python_split(m)
