"""Mixed topics, text files and the search index, on small made-up rows with the expected results written out."""

import pytest
from pyspark.sql import functions as F

from eddy.plans import counters, seasons, text, topics
from eddy.sinks.topics import messages_of
from eddy.sources.streams import socket_rows, topic_rows
from eddy.sources.tables import read_whole_lines

TOPIC = "source string, record_id bigint, arrival_ts timestamp, value string"


def test_messages_land_once_in_the_table_of_their_kind(spark, tmp_path):
    source, work = str(tmp_path / "topic"), str(tmp_path / "work")
    values = ['{"timeLong": 5, "name": null}', "u i c pv 7", "9,host,3", None, "heartbeat", "null", "u i c pv x", '{"timeLong": "x"}']
    spark.createDataFrame([("t", i, None, v) for i, v in enumerate(values)], TOPIC).write.parquet(source)

    def run():
        return sorted(map(tuple, topics.mixed_topic_ingest(spark, "", work, spark.readStream.schema(TOPIC).parquet(source)).collect()))

    expected = [("t", 0, "message", 5, None), ("t", 1, "click", 7000, "u"), ("t", 2, "reading", 9, "host")] + [("t", i, "unknown", None, None) for i in range(3, 8)]
    assert run() == expected
    spark.createDataFrame([("t", 8, None, "1,b,2,more")], TOPIC).write.mode("append").parquet(source)
    assert run() == [*expected, ("t", 8, "reading", 1, "b")]
    assert {r["raw_value"] for r in topics.landed(spark, work, "unknown").collect()} == set(values[3:])


def test_columns_of_the_topic_connector_are_mapped(spark):
    raw = spark.createDataFrame([(bytearray(b"x,y"), 3, 17)], "value binary, partition int, offset bigint").withColumn("timestamp", F.lit("2024-03-05").cast("timestamp"))
    row = topic_rows(raw).first()
    assert (row["record_id"], row["kafka_partition"], row["value"], row["arrival_ts"].year) == ((3 << 40) + 17, 3, "x,y", 2024)


def test_columns_of_sockets_and_published_messages_are_mapped(spark):
    lines = socket_rows(spark.createDataFrame([("a b",)], "value string").withColumn("timestamp", F.lit("2024-03-05").cast("timestamp")))
    assert [tuple(r) for r in lines.select("line", F.year("arrival_ts")).collect()] == [("a b", 2024)]
    assert [tuple(r) for r in messages_of(spark.createDataFrame([(1, 5)], "id int, free bigint"), "free").collect()] == [("5",)]


def test_filtered_values_are_written_once_across_restarts(spark, tmp_path):
    source, work = str(tmp_path / "ticks"), str(tmp_path / "work")
    for ticks in ([(1, 2), (2, 3)], [(3, 4)], []):
        spark.createDataFrame(ticks, "tick_id bigint, n bigint").write.mode("append").parquet(source)
        found = counters.stream_filter_to_files(spark, "", work, 0, spark.readStream.schema("tick_id bigint, n bigint").parquet(source))
    assert sorted(map(tuple, found.collect())) == [(1, 2), (3, 4)]
    assert sorted(r[0] for r in spark.read.text(f"{work}/out/lines").collect()) == ["2", "4"]


#: Made-up season lines: season, player, games, games started and five numbers per game.
LINE = "13-14,{},{},1,1,1,1,1,{}"


def test_equal_files_count_once_and_unused_lines_are_kept_apart(spark, tmp_path):
    files, work = tmp_path / "files", tmp_path / "work"
    (files / "sub").mkdir(parents=True)
    body = "﻿" + LINE.format("Ann", 10, 2.0) + "\n" + LINE.format("Ann", "0030", 4.0) + "\r" + LINE.format("Bob", 5, 1.5) + "\nheader\n"
    (files / "a.csv").write_text(body, newline="")
    (files / "sub" / "again.csv").write_text(body, newline="")
    (files / "other.csv").write_text(LINE.format("Bob", 5, 0.5) + "\n" + LINE.format("Bob", 0, 9) + "\n" + LINE.format("Bob", "1.0", 9) + "\n", newline="")
    turned = [LINE.format("Cy", 1, 1), LINE.format("Cy", 1, 2)]
    (files / "x.csv").write_text("\n".join(turned) + "\n")
    (files / "y.csv").write_text("\n".join(reversed(turned)) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40")  # several blocks for each file
    try:
        found = seasons.season_file_load(spark, str(files / "**"), str(work))
        assert {r["number"] for r in read_whole_lines(spark, str(files / "a.csv")).collect()} == {0, 1, 2}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {tuple(r) for r in found.collect()} == {("13-14", "Ann", 2, 40, 3.5), ("13-14", "Bob", 2, 10, 1.0), ("13-14", "Cy", 4, 4, 1.5)}
    unused = spark.read.parquet(str(work / "lines")).filter("games IS NULL").collect()
    assert {r["line"] for r in unused} >= {"header", LINE.format("Bob", 0, 9), LINE.format("Bob", "1.0", 9)}
    assert all(r["file_name"].endswith(".csv") and r["reason"] for r in unused)


def test_index_weighs_rare_words_higher_and_finds_sessions(spark, tmp_path):
    lines = [(1, 4, "The cat, the CAT"), (1, 2, "a cat"), (1, 2, "a cat"), (2, 1, "the dog"), (3, 9, "...")]
    spark.createDataFrame(lines, "session_id bigint, line_no bigint, line string").write.parquet(str(tmp_path / "text_lines.parquet"))
    index = text.text_search_index(spark, str(tmp_path))
    found = {(r["word"], r["session_id"]): tuple(r)[2:5] + (round(r["weight"], 4),) for r in index.collect()}
    assert found == {("cat", 1): (3, 2, 1, 3.2958), ("the", 1): (2, 4, 2, 0.8109), ("a", 1): (1, 2, 1, 1.0986), ("the", 2): (1, 1, 2, 0.4055), ("dog", 2): (1, 1, 1, 1.0986)}
    assert [tuple(r) for r in text.search_index(index, "The dog!").collect()] == [(2, 2, pytest.approx(1.5041, abs=1e-4), 1), (1, 1, pytest.approx(0.8109, abs=1e-4), 4)]
