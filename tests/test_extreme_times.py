"""Rows with times at both ends of the 64-bit range are counted, and leave all other rows as they were."""

import pytest

from eddy.plans import clicks, messages, readings

#: Made-up payloads with the smallest and largest valid times.
CLICKS = ["edge 1 1 pv -9223372036854775", "edge 1 1 pv 9223372036854775"]
READINGS = ["-9223372036854775808,edge,5", "9223372036854775807,edge,7"]
MESSAGES = ['{"timeLong":-9223372036854775808,"name":"edge"}', '{"timeLong":9223372036854775807,"name":"edge"}']

JOBS = [("click_log", CLICKS, clicks, ["hourly_behavior_counts", "event_time_page_views", "click_delay_profile", "top_categories_per_hour",
                                       "click_delay_quantiles_approx"]),
        ("host_readings", READINGS, readings, ["host_hourly_stats", "low_memory_windows", "host_reading_gaps", "late_readings_report", "windowed_host_mean",
                                               "host_free_quantiles_approx", "host_reading_anomalies", "host_memory_forecast"]),
        ("message_log", MESSAGES, messages, ["late_message_report", "windowed_message_count", "message_volume_forecast"])]


@pytest.mark.parametrize("table, payloads, module, names", JOBS, ids=[job[0] for job in JOBS])
def test_other_rows_stay_as_they_are(spark, data_dir, tmp_path, table, payloads, module, names):
    whole = f"{data_dir}/sf0.001"
    rows = spark.read.parquet(f"{whole}/{table}.parquet").select("record_id", "arrival_ts", "value")
    # they come last, a year later, so no other row is judged by them
    extreme = spark.createDataFrame([(1 << 60 | i, value) for i, value in enumerate(payloads)], "record_id bigint, value string").selectExpr(
        "record_id", "timestamp'2025-03-04 00:00:00' AS arrival_ts", "value")
    rows.unionByName(extreme).coalesce(1).write.parquet(str(tmp_path / f"{table}.parquet"))
    for name in names:
        found = {str(row) for row in getattr(module, name)(spark, str(tmp_path)).collect()}
        if name != "message_volume_forecast":  # it looks ahead from the last time of all messages
            assert {str(row) for row in getattr(module, name)(spark, whole).collect()} <= found, name


def test_extreme_times_have_a_defined_window(spark, tmp_path):
    spark.createDataFrame([(i, value) for i, value in enumerate(READINGS)], "record_id bigint, value string").selectExpr(
        "*", "current_timestamp() AS arrival_ts").write.parquet(str(tmp_path / "host_readings.parquet"))
    assert [tuple(r) for r in readings.host_reading_gaps(spark, str(tmp_path)).collect()] == [("edge", -2 ** 63, 2 ** 63 - 1, 2 ** 63 - 1)]
    found = {tuple(r) for r in readings.windowed_host_mean(spark, str(tmp_path)).collect()}
    assert found == {(None, -2 ** 63 + 1808, "edge", 5), (2 ** 63 - 1808, None, "edge", 7)}
