from pyspark.sql import functions as F

from eddy.operators.lookup import latest_per_key, lookup_left
from eddy.operators.routing import merge_typed, pick_route, pick_routes, with_prefix, with_routes


def test_lookup_keeps_one_row_per_probe_and_latest_load_wins(spark):
    dim = spark.createDataFrame([("x", 1, 1), ("x", 2, 2), ("z", None, 3)], "name string, age int, seq bigint")
    facts = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y"), (4, None)], "id int, name string")
    out = lookup_left(facts, latest_per_key(dim, "name", "seq", ["age"]), "name", "name")
    assert sorted((r["id"], r["age"]) for r in out.collect()) == [(1, 2), (2, 2), (3, None), (4, None)]
    assert "BroadcastHashJoin" in out._jdf.queryExecution().executedPlan().toString()


def test_routes_pick_and_union(spark):
    df = with_routes(spark.createDataFrame([(-3,), (0,), (1,), (2,)], "n bigint"))
    assert sorted(r["n"] for r in pick_route(df, "even").collect()) == [0, 2]
    assert sorted(r["n"] for r in pick_route(df, "odd").collect()) == [-3, 1]
    assert sorted(r["n"] for r in pick_routes(df, ["odd", "even"]).collect()) == [-3, 0, 1, 2]
    both = df.withColumn("routes", F.array(F.lit("odd"), F.lit("even")))
    assert pick_routes(both, ["odd", "even"]).count() == 4


def test_typed_merge_keeps_each_side_typed(spark):
    nums = spark.createDataFrame([(1,), (2,)], "num bigint")
    texts = with_prefix(spark.createDataFrame([(1,), (2,)], "n bigint"), "n", "str_", "text")
    merged = merge_typed(nums, "num", texts, "text")
    assert sorted((r["side"], r["num"], r["text"]) for r in merged.collect()) == \
        [("num", 1, None), ("num", 2, None), ("text", None, "str_1"), ("text", None, "str_2")]
