"""Whole jobs: text log input, queryable views, reruns that replace their outputs."""

from __future__ import annotations

from personae.plans import first_visit, tag_weighting
from personae.sources.clicklog import read_click_log
from personae.sources.tables import read_table
from tests.rows import spark_rows


def test_read_text_click_log(spark, tmp_path):
    lines = ["c1,open,NULL,2024-03-01,09:00:00", "c1,pay,1", "", "c2,view,0,2024-03-01,10:00:00,x"]
    (tmp_path / "log.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
    rows = read_click_log(spark, str(tmp_path / "log.txt")).orderBy("seq").collect()
    assert [r.cookie for r in rows] == ["c1", "c1", "", "c2"]
    assert rows[1].data_date is None and rows[3].time == "10:00:00"
    assert [r.seq for r in rows] == sorted(r.seq for r in rows)


def test_summary_is_a_view(spark, sf0001):
    first_visit.first_visit_summary(spark, sf0001)
    n = spark.sql("SELECT count(*) AS n FROM first_visit_summary").first().n
    assert n == first_visit.session_depth(spark, sf0001).count()


def test_weighting_rerun_replaces_stage_tables(spark, sf0001, tmp_path):
    behavior = read_table(spark, sf0001, "tag_behavior")
    weights = read_table(spark, sf0001, "act_weights")
    first = spark_rows(tag_weighting.run_tag_weighting(behavior, weights, "2017-07-20",
                                                       str(tmp_path)))
    second = spark_rows(tag_weighting.run_tag_weighting(behavior, weights, "2017-07-20",
                                                        str(tmp_path)))
    assert first == second
    for stage in ("user_tag_counts", "tag_global_counts", "tag_tfidf_ratio", "weighted_behavior"):
        assert spark.read.parquet(str(tmp_path / stage)).count() > 0
    counts = spark.read.parquet(str(tmp_path / "user_tag_counts")).count()
    assert counts == tag_weighting.user_tag_counts(spark, sf0001).count()


def test_command_line_export_and_backfill(spark, sf0001, tmp_path):
    from personae.__main__ import main
    main(["export", "--tables", sf0001, "--out", str(tmp_path / "exp"), "--day", "2019-01-20"])
    assert spark.read.parquet(str(tmp_path / "exp" / "2019-01-20")).count() == \
        spark_rows_count(spark, sf0001)
    main(["backfill", "--tables", sf0001, "--out", str(tmp_path / "bf")])
    assert spark.read.parquet(str(tmp_path / "bf" / "label_cells")).count() > 0
    assert spark.read.parquet(str(tmp_path / "bf" / "offset_ledger")).count() > 0


def spark_rows_count(spark, root):
    from personae.plans import profile_export
    return profile_export.profile_cells(spark, root).count()
