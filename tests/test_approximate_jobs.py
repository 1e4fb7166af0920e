"""Approximate jobs checked against exact answers within their stated error allowances."""

import math
import os

import pytest
from pyspark.sql import functions as F

from eddy.functions.timecols import utc_hour_start
from eddy.plans import clicks, messages, readings, text


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_hourly_unique_users_within_five_percent(spark, root):
    exact = {r["hour_start"]: r["users"] for r in clicks.hourly_unique_users(spark, root).collect()}
    for r in clicks.hourly_unique_users_approx(spark, root).collect():
        assert r["users_est"] >= 1
        assert abs(r["users_est"] - exact[r["hour_start"]]) <= 0.05 * exact[r["hour_start"]]


def test_distinct_words_within_two_percent(spark, root):
    exact = text.word_counts(spark, root)
    total, distinct = exact.agg(F.sum("cnt"), F.count(F.lit(1))).first()
    r = text.distinct_words_approx(spark, root).first()
    assert r["words"] == total
    assert abs(r["distinct_est"] - distinct) <= 0.02 * distinct


def test_heavy_hitters_report_exactly_the_frequent_words(spark, root):
    counts = {r["word"]: r["cnt"] for r in text.word_counts(spark, root).collect()}
    n = sum(counts.values())
    got = {r["word"]: r["est_cnt"] for r in text.word_heavy_hitters_approx(spark, root).collect()}
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0009 * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - counts[w]) <= 0.0001 * n


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_host_free_quantiles_within_rank_error(spark, root):
    vals = {}
    for r in readings.readings(spark, root).select("host", "ts_ms", "value").collect():
        vals.setdefault((r["host"], r["ts_ms"] - r["ts_ms"] % 3600000), []).append(r["value"])
    for r in readings.host_free_quantiles_approx(spark, root).collect():
        group = vals[(r["host"], r["hour_start_ms"])]
        assert r["readings"] == len(group)
        assert _rank_ok(group, r["p50"], 0.5) and _rank_ok(group, r["p95"], 0.95)


def test_click_delay_quantiles_within_rank_error(spark, root):
    d = clicks.with_delay(clicks.clicks(spark, root)).withColumn("h", utc_hour_start(F.col("arrival_ts")))
    vals = {}
    for r in d.select("h", "delay_ms").collect():
        vals.setdefault(r["h"], []).append(r["delay_ms"])
    for r in clicks.click_delay_quantiles_approx(spark, root).collect():
        group = vals[r["hour_start"]]
        assert r["clicks"] == len(group)
        assert _rank_ok(group, r["p50_delay_ms"], 0.5) and _rank_ok(group, r["p99_delay_ms"], 0.99)


def test_crawler_detection_flags_the_dominant_account(spark, root):
    flagged = {r["user_id"] for r in clicks.crawler_user_detection(spark, root).filter("is_crawler").collect()}
    top = clicks.user_activity_span(spark, root).orderBy(F.col("clicks").desc()).first()["user_id"]
    assert top in flagged


def _topic(spark, folder, name, values):
    """Write a topic table of made-up values and return the folder."""
    rows = [(i + 1, "2024-03-04 00:00:00", value) for i, value in enumerate(values)]
    raw = spark.createDataFrame(rows, "record_id bigint, arrival_ts string, value string")
    raw.withColumn("arrival_ts", F.to_timestamp("arrival_ts")).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_click_rate_is_judged_alike_for_users_with_few_clicks(spark, tmp_path):
    made_up = [f"fast {i % 7} 1 pv 10" for i in range(121)] + [f"slow{i} 1 1 pv 10" for i in range(4000)] + ["calm 1 1 pv 10"] * 120
    found = clicks.crawler_user_detection(spark, _topic(spark, tmp_path, "click_log", made_up))
    assert [(r["user_id"], r["reason"], r["distinct_items_est"]) for r in found.filter("is_crawler").collect()] == [("fast", "click_rate", 7)]


def test_memory_forecast_continues_the_line_through_hourly_means(spark, tmp_path):
    hour = 3_600_000
    made_up = [f"{h * hour + 5},rising,{100 * h}" for h in (1, 2, 3)] + [f"{h * hour},level,70" for h in (1, 2, 3)]
    made_up += [f"{h * hour},falling,{90 - 40 * h}" for h in (0, 1, 2)] + [f"{hour},single,8"]
    found = readings.host_memory_forecast(spark, _topic(spark, tmp_path, "host_readings", made_up)).collect()
    assert {r["host"]: r["forecast_free"] for r in found} == pytest.approx({"rising": 400.0, "level": 70.0, "falling": 0.0, "single": 8.0})


def test_message_forecast_weighs_recent_windows_more(spark, tmp_path):
    hour = 3_600_000
    made_up = [f'{{"name":"{name}","timeLong":{h * hour}}}' for name, h in [("a", 1), ("a", 3), ("a", 3), ("b", 2)]]
    found = messages.message_volume_forecast(spark, _topic(spark, tmp_path, "message_log", made_up)).collect()
    assert {r["name"]: r["forecast"] for r in found} == pytest.approx({"a": 0.3 * 2 + 0.3 * 0.49, "b": 0.3 * 0.7})
