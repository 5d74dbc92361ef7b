"""Tag-map clean-up, text forms, export cells and their order."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest

from personae.operators import cells as cl
from personae.operators import profiles as pf
from personae.plans.profile_export import export_profiles

SCHEMA = "cookieid string, data_date string, reserve string, tagsmap map<string,string>"


@pytest.fixture()
def profiles(spark):
    rows = [
        ("k1", "2019-01-20", None, {"b": "", "a": "1", "c": None}),
        ("k2", "2019-01-20", "", {}),
        ("k3", "2019-01-20", " ", None),
        ("k4", "2019-01-19", "vip", {"a": "1", "b": "1", "c": "2"}),
        ("k5", "2019-01-20", "x", {str(i): "1" for i in range(100)}),
        ("k6", "2019-01-20", "x", {str(i): "1" for i in range(101)}),
        (None, "2019-01-20", "x", {"a": "1"}),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def rows_by_id(df, col):
    return {r.cookieid: r[col] for r in df.collect()}


def test_render(profiles):
    got = rows_by_id(pf.render_tag_maps(profiles), "tags_text")
    assert got["k1"] == "{'a':'1','b':'','c':'null'}"
    assert got["k2"] == "{}" and got["k3"] == "NULL"


def test_split_columns(profiles):
    got = {r.cookieid: (r.tag_ids, r.tag_weights) for r in pf.split_tag_columns(profiles).collect()}
    assert got["k1"] == ("a:b:c", "1:-999999:-999999")
    assert got["k2"] == ("", "") and got["k3"] == (None, None)


def test_fill_and_cap(profiles):
    filled = rows_by_id(pf.fill_missing_weights(profiles), "tagsmap")
    assert filled["k1"] == {"a": "1", "b": "-999999", "c": "-999999"}
    assert filled["k2"] == {} and filled["k3"] is None
    capped = pf.clean_profiles(profiles).collect()
    assert sum(1 for r in capped if r.cookieid == "-1" and r.tagsmap == {"-1": "-1"}) == 1
    assert any(r.cookieid == "k5" and len(r.tagsmap) == 100 for r in capped)


def test_invert(profiles):
    got = rows_by_id(pf.invert_tag_maps(profiles), "inverted")
    assert got["k4"] == {"1": "b", "2": "c"}
    assert got["k1"] == {"1": "a", "": "b"} and got["k2"] == {} and got["k3"] is None


def test_blank_fields(profiles):
    got = rows_by_id(pf.fill_blank_fields(profiles), "reserve")
    assert (got["k1"], got["k2"], got["k3"]) == ("NULL", "NULL", " ")


def test_build_tag_maps(spark):
    pairs = spark.createDataFrame([("i", "b", "2", 1), ("i", "a", "1", 2), ("i", "b", "", 3),
                                   ("j", None, "5", 4)],
                                  "id string, tag string, weight string, seq bigint")
    got = {r.id: r.tagsmap for r in pf.build_tag_maps(pairs).collect()}
    assert got == {"i": {"a": "1", "b": ""}, "j": {}}


def test_cells_order_and_round_trip(spark):
    rows = [("9", "2019-01-20", "r", {"a": "1"}), ("10", "2019-01-20", None, None),
            (None, "2019-01-20", "r", {})]
    day = spark.createDataFrame(rows, SCHEMA)
    cells = cl.profiles_to_cells(day)
    ordered = [tuple(r)[:3] for r in cl.sort_cells(cells, 1).collect()]
    assert len(ordered) == 6 and ordered[0][0] == "10" and ordered[3][0] == "9"
    from pyspark.sql import functions as F
    back = cl.cells_to_rows(cells.withColumn("version_ts", F.current_timestamp()), "cf",
                            ("data_date", "reserve", "tagsmap"))
    got = {r.rowkey: (r.data_date, r.reserve, r.tagsmap) for r in back.collect()}
    assert got == {"9": ("2019-01-20", "r", "{'a':'1'}"), "10": ("2019-01-20", "NULL", "NULL")}


def test_numbered_positions(spark, tmp_path):
    rows = [(f"k{i % 7}", "cf", "q", str(i)) for i in range(200)]
    cells = spark.createDataFrame(rows, "rowkey string, family string, qualifier string, value string")
    got = cl.number_sorted(cells.repartition(5), str(tmp_path / "n")).collect()
    assert sorted(r.pos for r in got) == list(range(200))
    keys = [r.rowkey for r in sorted(got, key=lambda r: r.pos)]
    assert keys == sorted(keys)


def test_export_files_sorted_and_disjoint(spark, sf001, tmp_path):
    from personae.sources.tables import read_table
    out = export_profiles(read_table(spark, sf001, "profile_tags"), "2019-01-20",
                          str(tmp_path), partitions=4)
    first = sorted(out.collect())
    assert first
    ranges = []
    for path in sorted(glob.glob(str(tmp_path / "2019-01-20" / "*.parquet"))):
        t = pq.read_table(path).to_pylist()
        keys = [(r["rowkey"].encode(), r["family"].encode(), r["qualifier"].encode()) for r in t]
        assert keys == sorted(keys)
        if keys:
            ranges.append((keys[0], keys[-1]))
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi < lo
    again = export_profiles(read_table(spark, sf001, "profile_tags"), "2019-01-20", str(tmp_path))
    assert sorted(again.collect()) == first


def test_export_all_days_sorted_per_day(spark, sf001, tmp_path):
    from personae.plans.profile_export import export_all_days
    from personae.sources.tables import read_table
    out = export_all_days(read_table(spark, sf001, "profile_tags"), str(tmp_path), partitions=5)
    days = {r.day for r in out.select("day").distinct().collect()}
    assert len(days) > 1
    for day in days:
        ranges = []
        for path in sorted(glob.glob(str(tmp_path / f"day={day}" / "*.parquet"))):
            t = pq.read_table(path).to_pylist()
            keys = [(r["rowkey"].encode(), r["family"].encode(), r["qualifier"].encode())
                    for r in t]
            assert keys == sorted(keys)
            if keys:
                ranges.append((keys[0], keys[-1]))
        ranges.sort()
        for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
            assert hi < lo
