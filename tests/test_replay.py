"""Exact lateness across micro-batches: files in any order, one per batch, and restarts give the same windows."""

import random

import pytest

from eddy.plans import replays
from eddy.plans.readings import windowed_host_mean

SCHEMA = "record_id bigint, arrival_ts timestamp, value string"


def expected_windows(rows):
    """Used and late rows and the integer mean per window and host, judged one by one."""
    found, watermark = {}, None
    for _, ms, host, value in sorted(rows):
        used, late = found.setdefault((ms // 2000 * 2000, host), ([], []))
        (late if watermark is not None and ms // 2000 * 2000 + 1999 <= watermark else used).append(value)
        watermark = ms if watermark is None else max(watermark, ms)
    return {(*key, len(used), len(late), int(sum(used) / len(used)) if used else None) for key, (used, late) in found.items()}


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 1, 0, 2]], ids=["in order", "out of order"])
def test_windows_equal_a_row_by_row_replay(spark, tmp_path, order):
    pick = random.Random(3)
    rows = [(i * 3, 20_000 + i * 120 - pick.choice([0, 0, 0, 1500, 6000]) + pick.randrange(300), f"h{pick.randrange(3)}", pick.randrange(-90, 90)) for i in range(400)]
    rows.append((2000, 71_999, "edge", 1))  # the last millisecond of a window closes it for rows behind
    rows.append((2001, 70_000, "edge", 1))
    files, step = tmp_path / "files", len(rows) // 4 + 1
    source = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet
    messages = str(tmp_path / "none")
    spark.createDataFrame([], SCHEMA).write.parquet(messages)
    for n, part in enumerate(order):
        cut = [(i, f"{ms},{host},{value}") for i, ms, host, value in rows[part * step:(part + 1) * step]]
        spark.createDataFrame(cut, "record_id bigint, value string").selectExpr("record_id", "now() AS arrival_ts", "value").coalesce(1).write.parquet(str(files / str(n)))
        if n in (1, 3):  # the stream stops after two files and goes on with the other two
            found = replays.ordered_replay_stream(spark, "", work_dir=str(tmp_path / "work"), readings=source(str(files)), messages=source(messages))
    assert {(r["window_start_ms"], r["name"], r["used"], r["late"], r["mean"]) for r in found.collect()} == expected_windows(rows)


def test_each_mean_is_written_as_a_line_once(spark, tmp_path):
    source, work = str(tmp_path / "readings"), str(tmp_path / "work")

    def run(rows):
        spark.createDataFrame(rows, "record_id bigint, value string").selectExpr("record_id", "now() AS arrival_ts", "value").write.mode("append").parquet(source)
        windowed_host_mean(spark, "", work_dir=work, source=spark.readStream.schema(SCHEMA).parquet(source))
        return sorted(r[0] for r in spark.read.text(f"{work}/means").collect())

    assert run([(1, "1000,a,3"), (2, "2500,a,5")]) == ["0,2000,a,3"]
    assert run([(3, "2600,a,8"), (4, "9000,a,1")]) == ["0,2000,a,3", "2000,4000,a,6"]
    assert run([(5, "9001,a,1")]) == ["0,2000,a,3", "2000,4000,a,6"]


def test_a_live_stream_runs_until_stopped(spark, tmp_path):
    source = str(tmp_path / "readings")
    spark.createDataFrame([(1, None, "1000,a,3"), (2, None, "x,a,3")], SCHEMA).write.parquet(source)
    query, windows = replays.start_replay(spark, replays.reading_rows(spark.readStream.schema(SCHEMA).parquet(source)), str(tmp_path / "work"), every="1 second")
    try:
        query.processAllAvailable()
        spark.createDataFrame([(3, None, "1500,a,6")], SCHEMA).write.mode("append").parquet(source)
        query.processAllAvailable()
        assert query.isActive and [(r["used"], r["mean"]) for r in windows.read().collect()] == [(2, 4)]
    finally:
        query.stop()
