import random

from pyspark.sql import functions as F

from eddy.operators.lateness import flag_late, max_before


def test_max_before_matches_brute_force_across_bucket_levels(spark):
    rng = random.Random(7)
    ids = rng.sample(range(-5000, 200000), 3000)
    rows = [(i, rng.choice([None, rng.randint(-50, 10**6)])) for i in ids]
    df = spark.createDataFrame(rows, "id bigint, t bigint")
    got = {r["id"]: r["wm"] for r in max_before(df, "id", "t", "wm", bits=3, levels=3).collect()}
    best = None
    for i, t in sorted(rows):
        assert got[i] == best, i
        if t is not None:
            best = t if best is None else max(best, t)


def test_late_rows_follow_the_per_record_watermark(spark):
    # One key, 2 s windows, zero delay; arrivals in this order.
    times = [1000, 1500, 2000, 1600, 1700, 6000]
    df = spark.createDataFrame(list(enumerate(times)), "rid bigint, t bigint")
    flagged = flag_late(df, "rid", "t", 2000).orderBy("rid").collect()
    assert [r["late"] for r in flagged] == [False, False, False, True, True, False]
    assert [r["watermark_ms"] for r in flagged] == [None, 1000, 1500, 2000, 2000, 2000]
    counts = (flag_late(df, "rid", "t", 2000).filter(~F.col("late")).groupBy("window_start_ms").count()
              .orderBy("window_start_ms").collect())
    assert [(r[0], r[1]) for r in counts] == [(0, 2), (2000, 1), (6000, 1)]
