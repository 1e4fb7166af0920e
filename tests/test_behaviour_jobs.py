"""Jobs about what users and hosts do, on small made-up rows with the expected results written out."""

import re

import pytest

from eddy.operators.followers import score_followers
from eddy.plans import clicks, readings
from eddy.plans.clicks import category_recommendations

MINUTE = 60_000


def write(spark, folder, table, values):
    rows = spark.createDataFrame(list(enumerate(values)), "record_id bigint, value string").selectExpr("*", "timestamp'2024-03-05 10:00:00' AS arrival_ts")
    rows.write.parquet(str(folder / f"{table}.parquet"))
    return str(folder)


def test_sessions_end_after_half_an_hour_of_silence(spark, tmp_path):
    times = {"a": [0, 1800, 1800, 3601, 9000], "b": [7200], "c": [-9223372036854775, 9223372036854775], "d": [3500, 3700, 5400]}
    root = write(spark, tmp_path, "click_log", [f"{user} 1 1 pv {t}" for user in times for t in reversed(times[user])])
    assert {tuple(r) for r in clicks.session_counts_by_user(spark, root).collect()} == {
        ("a", 3, 5, 1_800_000), ("b", 1, 1, 0), ("c", 2, 2, 0), ("d", 1, 3, 1_900_000)}


def test_steps_of_the_funnel_count_from_the_first_view_on(spark, tmp_path):
    rows = [("u1", "c", "buy", 5), ("u1", "c", "pv", 9), ("u1", "c", "cart", 9),          # bought before the view, interested at the same moment
            ("u2", "c", "pv", 1), ("u2", "c", "pv", 7), ("u2", "c", "fav", 3), ("u2", "c", "buy", 4),
            ("u3", "c", "pv", 2), ("u3", "d", "buy", 3), ("u4", "c", "cart", 1), ("u4", "c", "PV", 1)]
    root = write(spark, tmp_path, "click_log", [f"{user} 1 {category} {behavior} {t}" for user, category, behavior, t in rows])
    assert [tuple(r) for r in clicks.category_conversion_funnel(spark, root).collect()] == [("c", 3, 2, 1, pytest.approx(1 / 3))]


def test_incidents_last_until_the_next_sound_minute(spark, tmp_path):
    low, sound = 5, 2 << 30
    minutes = [("a", 0, low), ("a", 1, low), ("a", 1, 3), ("a", 3, low), ("a", 5000, sound), ("a", 5001, low), ("b", 2, sound), ("b", 3, sound), ("b", 9, 1), ("B", 9, sound)]
    root = write(spark, tmp_path, "host_readings", [f"{m * MINUTE + 30},{host},{free}" for host, m, free in reversed(minutes)])
    assert {tuple(r) for r in readings.host_memory_incidents(spark, root).collect()} == {
        ("a", 0, 5000 * MINUTE, 3, 3), ("a", 5001 * MINUTE, None, 1, 5), ("b", 9 * MINUTE, None, 1, 1)}


def test_recommendations_follow_what_others_do_next(spark, tmp_path):
    # phones are followed by cases and cases by chargers; one very busy user only looks at shoes and hats
    rows = [(f"u{u}", category, behavior, 3600 * u + i) for u in range(20) for i, (category, behavior) in enumerate(
        [("phone", "pv"), ("case", "buy"), ("charger", "cart")])]
    rows += [("busy", ["shoe", "hat"][i % 2], "pv", i) for i in range(400)] + [("new", "phone", "pv", 5), ("lost", "book", "pv", 5), ("new", "x", "other", 6), ("new", "phone", "other", 7)]
    root = write(spark, tmp_path, "click_log", [f"{user} 1 {category} {behavior} {t}" for user, category, behavior, t in rows])
    found = category_recommendations(spark, root, k=2).collect()
    by_user = {}
    for r in sorted(found, key=lambda r: (r["user_id"], r["rank"])):
        by_user.setdefault(r["user_id"], []).append((r["category_id"], r["learned"]))
    assert len(by_user) == 23 and all(len(best) == 2 for best in by_user.values())
    assert by_user["new"][0] == ("case", True) and by_user["u3"] == [("charger", True), ("case", True)]
    assert [learned for _, learned in by_user["lost"]] == [False, False]


def test_followers_are_sent_once_to_a_block_of_users(spark):
    tastes = [(f"u{u}", f"c{c}", 1.0 + (u * c) % 7) for u in range(60) for c in range(u % 9 + 1)] + [("alone", "z", 1.0)]
    shares = [(f"c{c}", f"c{(c * 3 + i) % 11}", (i + c) / 16) for c in range(9) for i in range(5)]
    liked = spark.createDataFrame(tastes, "user_id string, category_id string, taste double")
    followed = spark.createDataFrame(shares, "before string, next string, share double")
    scores = {}
    for user, category, taste in tastes:
        for before, following, share in shares:
            if before == category and share > 0:
                scores.setdefault(user, {}).setdefault(following, []).append(taste * share)
    best = {(user, category, sum(parts)) for user, found in scores.items()
            for category, parts in sorted(found.items(), key=lambda item: (-sum(item[1]), item[0]))[:3]}
    for block_tastes in (20, 1000):
        assert {tuple(row) for row in score_followers(liked, followed, 3, block_tastes).collect()} == best


def test_recommendations_shuffle_no_row_for_each_user_and_follower(spark, tmp_path):
    root = write(spark, tmp_path, "click_log", [f"u{u} 1 c{i} pv {i}" for u in range(3) for i in range(4)])
    plan = category_recommendations(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_id#" in plan and not re.search(r"hashpartitioning\(user_id#\d+, (next|category_id)#", plan)
