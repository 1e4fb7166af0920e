"""Physical plan shapes the jobs rely on at scale."""

import os

import pytest

from eddy.plans import clicks, readings, seasons, text
from eddy.sources.tables import read_whole_lines


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_global_top_k_avoids_a_full_sort(spark, root):
    assert "TakeOrderedAndProject" in _plan(text.top_words(spark, root))
    assert "TakeOrderedAndProject" in _plan(seasons.top_groups(spark, root))


def test_batch_jobs_stay_in_the_jvm(spark, root):
    for df in [text.word_counts(spark, root), clicks.top_users_by_page_views(spark, root),
               readings.host_reading_gaps(spark, root), readings.late_readings_report(spark, root)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_prune_columns(spark, root):
    plan = _plan(clicks.hourly_behavior_counts(spark, root))
    assert "ReadSchema: struct<value:string>" in plan or "ReadSchema: struct<record_id" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(clicks.top_categories_per_hour(spark, root))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_text_files_are_read_once_where_line_numbers_are_not_used(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one\n\ntwo")
    (tmp_path / "empty.txt").write_text("")
    lines = read_whole_lines(spark, str(tmp_path))
    texts = lines.select("file", "line")
    assert _plan(texts).count("FileScan text") == 1
    assert sorted(r["line"] for r in texts.collect()) == ["", "one", "two"]
    assert sorted((r["number"], r["line"]) for r in lines.collect()) == [(0, "one"), (1, ""), (2, "two")]
