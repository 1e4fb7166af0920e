import json

from pyspark.sql import functions as F

from eddy.operators.ingest import (DROPPED, INVALID, VALID, tag_clicks, tag_messages, tag_readings,
                                   tag_season_lines)
from eddy.sources.tables import read_table

TS = "2024-03-04 00:00:00"


def _raw(spark, values):
    rows = [(i + 1, TS, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "record_id bigint, arrival_ts string, value string").withColumn(
        "arrival_ts", F.to_timestamp("arrival_ts"))


def test_click_line_parses_five_fields_and_ignores_the_sixth(spark):
    out = tag_clicks(_raw(spark, ["12 223 3342 332 222 1212"])).first()
    assert out["status"] == VALID
    assert (out["user_id"], out["item_id"], out["category_id"], out["behavior"], out["timestampin"]) == \
        ("12", "223", "3342", "332", 222000)


def test_click_rejects(spark):
    values = [None, "1 2 3", "1 2 3 pv 17x", "1 2 3 pv 9223372036854776", "1  3 pv 10", "1 2 3 pv 10\r"]
    got = [r["status"] for r in tag_clicks(_raw(spark, values)).orderBy("record_id").collect()]
    assert got == [INVALID, INVALID, INVALID, INVALID, VALID, INVALID]


def test_readings_drop_comma_free_lines_and_quarantine_malformed_ones(spark):
    values = ["1000,m1,10", "1500,m1,15", "1800,m2,-7", "1900,m2,0", "no-comma", "2000,m1,4,extra",
              None, "1000,m1", "1000,m1,x", "t1000,m1,5", "1000,m1, 5", "1000,m1,5.0"]
    rows = tag_readings(_raw(spark, values)).orderBy("record_id").collect()
    assert [r["status"] for r in rows] == [VALID] * 4 + [DROPPED, VALID, DROPPED] + [INVALID] * 5
    assert (rows[5]["ts_ms"], rows[5]["host"], rows[5]["value"]) == (2000, "m1", 4)


def test_messages_follow_the_binding_rules(spark):
    # Made-up messages covering each binding rule.
    values = ['{"timeLong":1000,"name":"a","bizID":"b1","time":"t","message":"hi"}',
              '{"timeLong":"1500","name":"a"}', '{"name":"b"}', "null", " null ", None,
              '{"timeLong":2000,"name":"a"}', "{bad", '{"timeLong":1.5}', '{"timeLong":"x"}',
              '[{"name":"x"}]', '{"a":1} junk', '{"Name":"x","timeLong":null}', '{"message":"a\\nb \\"q\\""}']
    rows = tag_messages(_raw(spark, values)).orderBy("record_id").collect()
    status = [r["status"] for r in rows]
    assert status == [VALID, VALID, VALID, DROPPED, DROPPED, DROPPED, VALID, INVALID, INVALID, INVALID,
                      INVALID, INVALID, VALID, VALID]
    assert [r["time_long"] for r in rows[:3]] == [1000, 1500, 0]
    assert rows[12]["name"] is None and rows[12]["time_long"] == 0
    assert rows[13]["message"] == 'a\nb "q"'


def test_message_validity_agrees_with_a_json_parser(spark, data_dir):
    tagged = tag_messages(read_table(spark, f"{data_dir}/odd", "message_log")).select("raw_value", "status").collect()

    def expected(value):
        if value is None or value.strip(" \t\n\r") == "null":
            return DROPPED
        try:
            obj = json.loads(value)
        except ValueError:
            return INVALID
        if not isinstance(obj, dict):
            return INVALID
        t = obj.get("timeLong")
        if t is None or (isinstance(t, int) and not isinstance(t, bool) and -2**63 <= t < 2**63):
            return VALID
        if isinstance(t, str) and t.lstrip("+-").isdigit() and t.lstrip("+-").isascii() and \
                t[:1] in "+-0123456789" and t.count("+") + t.count("-") <= 1:
            return VALID if -2**63 <= int(t) < 2**63 else INVALID
        return INVALID
    mismatches = [(r["raw_value"], r["status"]) for r in tagged if expected(r["raw_value"]) != r["status"]]
    assert not mismatches, mismatches[:5]


def test_season_lines(spark):
    # Made-up season lines: a good line, a header, a byte-order mark, a DNP field, short, empty, padded.
    lines = ["13-14,Kai-Lan,80,80,35.5,3.1,1.2,0.4,27.9", "season,player,play_num,first_court,time,a,s,b,scores",
             "﻿13-14,Kai-Lan,80,80,35.5,3.1,1.2,0.4,27.9", "13-14,Kai-Lan,80,80,DNP,3.1,1.2,0.4,27.9",
             "13-14,Kai-Lan,80", "", "13-14,Kai-Lan,80,80, 35.5 ,.5,1e1,3.,27.9,extra,,",
             "13-14,Kai-Lan,80, 80,35.5,3.1,1.2,0.4,27.9"]
    df = spark.createDataFrame([("f.csv", i + 1, v) for i, v in enumerate(lines)], "file_name string, line_no int, line string")
    rows = tag_season_lines(df).orderBy("line_no").collect()
    assert [r["status"] for r in rows] == [VALID, INVALID, VALID, INVALID, INVALID, INVALID, VALID, INVALID]
    assert rows[2]["season"] == "﻿13-14"
    assert (rows[6]["time"], rows[6]["assists"], rows[6]["steals"], rows[6]["blocks"]) == (35.5, 0.5, 10.0, 3.0)


def test_messages_must_be_one_json_object(spark):
    values = ['{"name":"a"}{"name":"b"}', '{"name":"a"},{"name":"b"}', '{"name":"a"} }', '{"name":"a"}', ' {"name": "b", "bizID": null} ']
    rows = spark.createDataFrame([(i, None, v) for i, v in enumerate(values)], "record_id bigint, arrival_ts timestamp, value string")
    assert [r["status"] for r in tag_messages(rows).orderBy("record_id").collect()] == ["invalid"] * 3 + ["valid"] * 2


def test_messages_are_parsed_as_json_no_more_often_than_needed(spark):
    # Made-up values: rows that are no messages keep what fields they have.
    values = ["u i c pv 7", "5", "", None, " null ", '[{"name":"a"}]', '{"name":"b"} tail', '{"name":"c"},0']
    tagged = tag_messages(_raw(spark, values))
    assert [(r["status"], r["name"], r["time_long"]) for r in tagged.orderBy("record_id").collect()] == [
        ("invalid", None, 0)] * 3 + [("dropped", None, 0)] * 2 + [("invalid", name, 0) for name in (None, "b", "c")]
    plan = tagged.select("status")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 2  # the message, and whether anything follows it
    assert "WHEN Contains(value" in plan
