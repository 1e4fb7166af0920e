import os

from pyspark.sql.types import StructType

from eddy.streaming.batches import Output, batch_writer, read_committed

SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": "k", "type": "string", "nullable": True, "metadata": {}},
    {"name": "v", "type": "long", "nullable": True, "metadata": {}}]})


def test_a_replayed_batch_is_written_once(spark, tmp_path):
    root = str(tmp_path / "out")
    pushed = []
    handle = batch_writer(root, [Output("rows", action=lambda df: pushed.append(df.count()))])
    batch = spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA)
    handle(batch, 0)
    handle(batch, 0)
    assert sorted(tuple(r) for r in read_committed(spark, root, "rows", SCHEMA).collect()) == [("a", 1), ("b", 2)]
    assert pushed == [2]


def test_uncommitted_attempts_are_invisible(spark, tmp_path):
    root = str(tmp_path / "out")
    handle = batch_writer(root, [Output("rows")])
    handle(spark.createDataFrame([("a", 1)], SCHEMA), 0)
    handle(spark.createDataFrame([("a", 5), ("b", 2)], SCHEMA), 1)
    # An attempt that wrote its data but died before committing.
    orphan = os.path.join(root, "rows", "batch=2", "attempt=adead")
    spark.createDataFrame([("a", 99)], SCHEMA).write.parquet(orphan)
    assert sorted(tuple(r) for r in read_committed(spark, root, "rows", SCHEMA).collect()) == [("a", 1), ("a", 5), ("b", 2)]
