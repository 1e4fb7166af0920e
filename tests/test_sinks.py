import json
import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import functions as F

from eddy.sinks.files import write_lines_counted
from eddy.sinks.lists import push_to_lists

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RecordingClient:
    """Records each push call as one JSON line in a file (runs inside a Python worker)."""

    def __init__(self, path):
        self._out = open(path, "a", encoding="utf-8")

    def push_many(self, key, values):
        self._out.write(json.dumps([key, values]) + "\n")

    def close(self):
        self._out.close()


def test_list_push_prepends_in_partition_order(spark, tmp_path):
    df = spark.createDataFrame([("l_words", "a"), ("l_words", "b"), ("l_words", "a b")], "key string, value string")
    log = str(tmp_path / "pushes.jsonl")
    push_to_lists(df.coalesce(1), lambda: RecordingClient(log))
    lists = {}
    with open(log, encoding="utf-8") as f:
        for line in f:
            key, values = json.loads(line)
            for v in values:
                lists.setdefault(key, []).insert(0, v)
    assert lists["l_words"] == ["a b", "b", "a"]


def test_counted_write_counts_what_it_writes(spark, tmp_path):
    df = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "line string").repartition(3)
    path = str(tmp_path / "lines")
    assert write_lines_counted(df, F.col("line"), path) == 4
    assert sorted(r["value"] for r in spark.read.text(path).collect()) == ["a", "b", "c", "d"]
