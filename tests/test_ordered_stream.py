"""Stream jobs give the same rows for one file and for several, in any order, and after a restart."""

import pytest
from pyspark.sql import functions as F

from eddy.plans import clicks, messages, readings, text

JOBS = {
    "host_readings": (readings.windowed_host_mean,),
    "message_log": (messages.windowed_message_count,),
    "click_log": (clicks.user_page_views,),
    "text_lines": (text.tumbling_word_count, text.running_word_totals),
}


@pytest.mark.parametrize("table", list(JOBS))
def test_results_do_not_depend_on_files_or_their_order(spark, data_dir, tmp_path, table):
    whole = f"{data_dir}/sf0.001"
    rows = spark.read.parquet(f"{whole}/{table}.parquet")
    key = "arrival_ts" if table == "text_lines" else "record_id"
    parts = rows.repartitionByRange(3, key).withColumn("part", F.spark_partition_id()).cache()
    for part in (2, 0, 1):
        parts.filter(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(str(tmp_path / f"{table}.parquet"))
    for job in JOBS[table]:
        files = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / f"{table}.parquet"))
        expected = sorted(map(str, job(spark, whole).collect()))
        assert expected
        assert sorted(map(str, job(spark, str(tmp_path)).collect())) == expected
        assert sorted(map(str, job(spark, "", work_dir=str(tmp_path / job.__name__), source=files).collect())) == expected


def test_windowed_means_survive_a_restart_and_odd_hosts(spark, tmp_path):
    source, work = str(tmp_path / "readings"), str(tmp_path / "work")
    schema = "record_id bigint, arrival_ts timestamp, value string"

    def run():
        return sorted(map(tuple, readings.windowed_host_mean(
            spark, "", work_dir=work, source=spark.readStream.schema(schema).parquet(source)).collect()))

    spark.createDataFrame([(1, None, "1000,a\nb,1"), (2, None, "1500,a\nb,2"), (3, None, "2000,k,5"), (4, None, "1700,k,9")], schema).write.parquet(source)
    first = run()
    assert first == [(0, 2000, "a\nb", 1), (2000, 4000, "k", 5)]
    assert run() == first
    spark.createDataFrame([(5, None, "6000,k,7")], schema).write.mode("append").parquet(source)
    assert run() == [*first, (6000, 8000, "k", 7)]
