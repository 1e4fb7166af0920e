import collections

from eddy.plans.text import running_word_count
from eddy.streaming.stateful import running_counts_batch


def test_batch_running_counts_match_brute_force_with_small_chunks(spark):
    words = ["a"] * 37 + ["b"] * 5 + [""] * 3 + ["c"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    got = sorted((r["word"], r["cnt"]) for r in running_counts_batch(df, chunk=4).collect())
    seen = collections.Counter()
    expected = []
    for w in words:
        seen[w] += 1
        expected.append((w, seen[w]))
    assert got == sorted(expected)


def test_running_counts_survive_a_restart(spark, tmp_path):
    source = tmp_path / "lines"
    source.mkdir()

    def run():
        lines = spark.readStream.schema("line string").option("recursiveFileLookup", "true").parquet(str(source))
        return running_word_count(spark, "", work_dir=str(tmp_path / "work"), source=lines)

    spark.createDataFrame([("a,a,b",)], "line string").write.parquet(str(source / "part1"))
    run()
    spark.createDataFrame([("a",)], "line string").write.parquet(str(source / "part2"))
    assert sorted(map(tuple, run().collect())) == [("a", 1), ("a", 2), ("a", 3), ("b", 1)]
