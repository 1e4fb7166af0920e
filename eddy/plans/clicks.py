"""Jobs over the click topic (table ``click_log``: ``userId itemId categoryId behavior epochSeconds``).

All jobs start from the same column-expression parser, so only valid clicks
reach the aggregates.  A single user may send a large share of all clicks;
every per-user aggregate here is a partial aggregate (pre-summed per task)
and per-group rankings use a partial group limit, so that user never
gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.timecols import clipped_difference, hour_start_ms, utc_date, utc_hour_start, window_end_ms, window_number
from eddy.operators import sketches
from eddy.operators.ingest import CLICK_COLUMNS, tag_clicks, valid_clicks, valid_rows
from eddy.operators.dedup import collapse_copies
from eddy.operators.followers import score_followers
from eddy.operators.sequences import consecutive_gaps
from eddy.operators.topk import top_k_per_group
from eddy.plans.common import checkpointed, job_folder, stream, sub, table, write_tagged
from eddy.plans.sql_common import VALID_CLICKS_SQL
from eddy.streaming.batches import Output, run_to_completion
from eddy.streaming.current import CurrentTable, merge_into_snapshot
from eddy.streaming.totals import totals_output

MINUTE_MS = 60_000


def clicks(spark: SparkSession, root: str) -> DataFrame:
    """Valid click rows (the typed table), computed from the raw capture."""
    return valid_clicks(table(spark, root, "click_log"))


def click_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse clicks; write the typed table and the quarantine in one pass; return the typed rows."""
    folder = job_folder(spark, "click_ingest", out_dir)
    return write_tagged(tag_clicks(table(spark, root, "click_log")), folder, CLICK_COLUMNS, "value")


CLICK_INGEST_SQL = VALID_CLICKS_SQL


def click_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct raw payload with its first record, first arrival and number of copies."""
    return collapse_copies(table(spark, root, "click_log"))


CLICK_DEDUP_SQL = """
SELECT value, min(record_id) AS first_record_id, arg_min(arrival_ts, record_id) AS first_arrival, count(*) AS copies
FROM click_log WHERE value IS NOT NULL GROUP BY value
"""


def user_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """Per user: valid clicks and the first and last click by event time and by arrival time."""
    return clicks(spark, root).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.min("timestampin").alias("first_event_ms"), F.max("timestampin").alias("last_event_ms"),
        F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival"))


USER_ACTIVITY_SPAN_SQL = f"""
SELECT user_id, count(*) AS clicks, min(timestampin) AS first_event_ms, max(timestampin) AS last_event_ms,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM ({VALID_CLICKS_SQL}) GROUP BY user_id
"""


def with_delay(df: DataFrame) -> DataFrame:
    """Add ``delay_ms``: arrival (epoch ms, truncated) minus event time, clipped to 64 bits; negative when the event is ahead."""
    return df.withColumn("delay_ms", clipped_difference(F.unix_millis("arrival_ts"), F.col("timestampin")))


def click_delay_profile(spark: SparkSession, root: str, late_after_ms: int = MINUTE_MS) -> DataFrame:
    """Per arrival hour: clicks, clicks arriving more than ``late_after_ms`` late, min and max delay."""
    d = with_delay(clicks(spark, root)).withColumn("hour_start", utc_hour_start(F.col("arrival_ts")))
    return d.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count(F.when(F.col("delay_ms") > late_after_ms, 1)).alias("late_clicks"),
        F.min("delay_ms").alias("min_delay_ms"), F.max("delay_ms").alias("max_delay_ms"))


CLICK_DELAY_PROFILE_SQL = f"""
SELECT to_timestamp((epoch_us(arrival_ts) // 3600000000) * 3600) AS hour_start, count(*) AS clicks,
       count(*) FILTER (WHERE delay_ms > 60000) AS late_clicks, min(delay_ms) AS min_delay_ms, max(delay_ms) AS max_delay_ms
FROM (SELECT *, epoch_us(arrival_ts) // 1000 - timestampin AS delay_ms FROM ({VALID_CLICKS_SQL}))
GROUP BY 1
"""


def hourly_behavior_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid clicks per event hour (epoch ms) and behavior."""
    c = clicks(spark, root).withColumn("hour_start_ms", hour_start_ms(F.col("timestampin")))
    return c.groupBy("hour_start_ms", "behavior").agg(F.count(F.lit(1)).alias("clicks"))


HOURLY_BEHAVIOR_COUNTS_SQL = f"""
SELECT timestampin - (timestampin % 3600000 + 3600000) % 3600000 AS hour_start_ms, behavior, count(*) AS clicks
FROM ({VALID_CLICKS_SQL}) GROUP BY 1, 2
"""


def top_categories_per_hour(spark: SparkSession, root: str, k: int = 5, behavior: str = "pv") -> DataFrame:
    """The ``k`` most viewed categories of every event hour, ties by category id."""
    views = (clicks(spark, root).filter(F.col("behavior") == behavior)
             .withColumn("hour_start_ms", hour_start_ms(F.col("timestampin")))
             .groupBy("hour_start_ms", "category_id").agg(F.count(F.lit(1)).alias("views")))
    ranked = top_k_per_group(views, ["hour_start_ms"], k, [F.col("views").desc(), F.col("category_id").asc()])
    return ranked.select("hour_start_ms", F.col("rank").cast("int"), "category_id", "views")


TOP_CATEGORIES_PER_HOUR_SQL = f"""
SELECT hour_start_ms, CAST(rank AS INTEGER) AS rank, category_id, views FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_start_ms ORDER BY views DESC, category_id) AS rank FROM (
    SELECT timestampin - (timestampin % 3600000 + 3600000) % 3600000 AS hour_start_ms, category_id, count(*) AS views
    FROM ({VALID_CLICKS_SQL}) WHERE behavior = 'pv' GROUP BY 1, 2))
WHERE rank <= 5
"""


def hourly_unique_users(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users and clicks per arrival hour."""
    c = clicks(spark, root).withColumn("hour_start", utc_hour_start(F.col("arrival_ts")))
    return c.groupBy("hour_start").agg(F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("clicks"))


HOURLY_UNIQUE_USERS_SQL = f"""
SELECT to_timestamp((epoch_us(arrival_ts) // 3600000000) * 3600) AS hour_start,
       count(DISTINCT user_id) AS users, count(*) AS clicks
FROM ({VALID_CLICKS_SQL}) GROUP BY 1
"""


def hourly_unique_users_approx(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and a HyperLogLog++ estimate of distinct users per arrival hour (1% rsd)."""
    c = clicks(spark, root).withColumn("hour_start", utc_hour_start(F.col("arrival_ts")))
    return c.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.greatest(sketches.approx_distinct(F.col("user_id")), F.lit(1).cast("bigint")).alias("users_est"))


def top_users_by_page_views(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most valid clicks on each UTC arrival day, ties by user id."""
    per_day = (clicks(spark, root).withColumn("day", utc_date(F.col("arrival_ts")))
               .groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("clicks")))
    ranked = top_k_per_group(per_day, ["day"], k, [F.col("clicks").desc(), F.col("user_id").asc()])
    return ranked.select("day", F.col("rank").cast("int"), "user_id", "clicks")


TOP_USERS_BY_PAGE_VIEWS_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, user_id, clicks FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY clicks DESC, user_id) AS rank FROM (
    SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS day, user_id, count(*) AS clicks
    FROM ({VALID_CLICKS_SQL}) GROUP BY 1, 2))
WHERE rank <= 10
"""


def click_delay_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival hour: clicks and approximate median and 99th percentile of the arrival delay."""
    d = with_delay(clicks(spark, root)).withColumn("hour_start", utc_hour_start(F.col("arrival_ts")))
    q = d.groupBy("hour_start").agg(F.count(F.lit(1)).alias("clicks"),
                                    sketches.approx_quantiles(F.col("delay_ms"), [0.5, 0.99]).alias("_q"))
    return q.select("hour_start", "clicks", F.col("_q")[0].alias("p50_delay_ms"), F.col("_q")[1].alias("p99_delay_ms"))


def event_time_page_views(spark: SparkSession, root: str, size_ms: int = 10_000) -> DataFrame:
    """Valid clicks per user per epoch-aligned window of their own event time, labelled by window end."""
    c = clicks(spark, root).withColumn("window_end_ms", window_end_ms(F.col("timestampin"), size_ms))
    return c.groupBy("window_end_ms", "user_id").agg(F.count(F.lit(1)).alias("pvcount"))


EVENT_TIME_PAGE_VIEWS_SQL = f"""
SELECT timestampin - (timestampin % 10000 + 10000) % 10000 + 10000 AS window_end_ms, user_id, count(*) AS pvcount
FROM ({VALID_CLICKS_SQL}) GROUP BY 1, 2
"""


def crawler_user_detection(spark: SparkSession, root: str, max_share: float = 0.05, max_per_minute: int = 120) -> DataFrame:
    """Flag users whose clicking looks automated.

    Per user: valid clicks, share of all valid clicks, distinct items, active
    minutes and the busiest minute (by arrival).  A user is flagged when its
    share exceeds ``max_share`` (one account sending a large slice of all
    traffic), or when its busiest minute is above ``max_per_minute``.  Every
    user appears once with its flag and, if flagged, the reason.  Clicks are
    aggregated by user and minute, with a sketch of the items, then by user.
    """
    c = clicks(spark, root).withColumn("minute", F.unix_millis("arrival_ts") - F.pmod(F.unix_millis("arrival_ts"), F.lit(MINUTE_MS)))
    minutes = c.groupBy("user_id", "minute").agg(F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("item_id", 14).alias("items"))
    users = checkpointed(minutes.groupBy("user_id").agg(
        F.sum("n").alias("clicks"), F.hll_sketch_estimate(F.hll_union_agg("items")).alias("distinct_items_est"),
        F.count(F.lit(1)).alias("active_minutes"), F.max("n").alias("peak_per_minute")))
    total = users.agg(F.sum("clicks")).first()[0] or 1
    share = F.col("clicks") / F.lit(float(total))
    reason = (F.when(share > max_share, F.lit("traffic_share"))
              .when(F.col("peak_per_minute") > max_per_minute, F.lit("click_rate")))
    return users.select("user_id", "clicks", share.alias("share"), "distinct_items_est", "active_minutes",
                         "peak_per_minute", reason.isNotNull().alias("is_crawler"), reason.alias("reason"))


def session_counts_by_user(spark: SparkSession, root: str, gap_ms: int = 30 * MINUTE_MS) -> DataFrame:
    """Per user: sessions (clicks no more than ``gap_ms`` apart), clicks and the longest session.

    A session ends where a user is silent for longer, so it is enough to find the silences.
    They are found hour by hour, which spreads a very active user over many tasks.
    """
    times = clicks(spark, root).groupBy("user_id", "timestampin").agg(F.count(F.lit(1)).alias("clicks"))
    users = times.groupBy("user_id").agg(F.sum("clicks").alias("clicks"), F.min("timestampin").alias("first"), F.max("timestampin").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("gap_start_ms")
    silences = consecutive_gaps(times, "user_id", "timestampin", gap_ms).withColumn(
        "length", clipped_difference(F.col("gap_start_ms"), F.lag("gap_end_ms").over(in_order)))
    ends = silences.groupBy("user_id").agg(F.count(F.lit(1)).alias("silences"), F.min("gap_start_ms").alias("first_end"),
                                           F.max("gap_end_ms").alias("last_start"), F.max("length").alias("inner"))
    longest = F.greatest("inner", clipped_difference(F.coalesce("first_end", "last"), F.col("first")),
                         clipped_difference(F.col("last"), F.coalesce("last_start", "first")))
    return users.join(ends, "user_id", "left").select(
        "user_id", (F.coalesce("silences", F.lit(0)) + 1).alias("sessions"), "clicks", longest.alias("longest_ms"))


SESSION_COUNTS_BY_USER_SQL = f"""
SELECT user_id, CAST(count(*) AS BIGINT) AS sessions, CAST(sum(clicks) AS BIGINT) AS clicks, max(last - first) AS longest_ms
FROM (SELECT user_id, session, count(*) AS clicks, min(timestampin) AS first, max(timestampin) AS last
      FROM (SELECT user_id, timestampin, sum(starts) OVER (PARTITION BY user_id ORDER BY timestampin, record_id ROWS UNBOUNDED PRECEDING) AS session
            FROM (SELECT user_id, timestampin, record_id, CASE WHEN timestampin - lag(timestampin) OVER (PARTITION BY user_id ORDER BY timestampin, record_id)
                         <= 1800000 THEN 0 ELSE 1 END AS starts FROM ({VALID_CLICKS_SQL})))
      GROUP BY user_id, session)
GROUP BY user_id
"""


def category_conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per category: users who viewed it, those who then showed interest, those who then bought, and the share that did.

    A step counts from a user's first view of the category on.  Whether one followed is known
    from its last occurrence, so a user's clicks are never brought together.
    """
    def at(extreme: Callable, *behaviors: str) -> Column:
        return extreme(F.when(F.col("behavior").isin(*behaviors), F.col("timestampin")))

    steps = clicks(spark, root).groupBy("category_id", "user_id").agg(
        at(F.min, "pv").alias("viewed"), at(F.max, "cart", "fav").alias("interest"), at(F.max, "buy").alias("bought"))
    funnel = steps.filter("viewed IS NOT NULL").groupBy("category_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("interest") >= F.col("viewed")).alias("interested"),
        F.count_if(F.col("bought") >= F.col("viewed")).alias("buyers"))
    return funnel.withColumn("conversion", F.col("buyers") / F.col("viewers"))


CATEGORY_CONVERSION_FUNNEL_SQL = f"""
WITH c AS ({VALID_CLICKS_SQL}),
v AS (SELECT category_id, user_id, min(timestampin) AS viewed FROM c WHERE behavior = 'pv' GROUP BY 1, 2),
s AS (SELECT v.category_id, v.user_id, max(CASE WHEN behavior IN ('cart', 'fav') THEN 1 ELSE 0 END) AS interested, max(CASE WHEN behavior = 'buy' THEN 1 ELSE 0 END) AS bought
      FROM v JOIN c ON v.category_id = c.category_id AND v.user_id = c.user_id AND c.timestampin >= v.viewed GROUP BY 1, 2)
SELECT category_id, count(*) AS viewers, CAST(sum(interested) AS BIGINT) AS interested, CAST(sum(bought) AS BIGINT) AS buyers, sum(bought) / count(*) AS conversion
FROM s GROUP BY category_id
"""


#: How much a click says about what a user wants.
INTEREST = {"pv": 1.0, "fav": 2.0, "cart": 3.0, "buy": 4.0}


def category_recommendations(spark: SparkSession, root: str, k: int = 5, neighbours: int = 20) -> DataFrame:
    """The ``k`` categories that each user is most likely to want next: ``(user_id, rank, category_id, score, learned)``.

    What follows what is learned from pairs of different categories that a user clicks one
    after the other within an hour.  A pair counts by the interest its second click shows,
    divided by the root of the user's clicks in that hour: busy users count for more, but not
    in proportion, and no click is left out.  A category's score for a user sums, over the
    categories the user clicked, the user's interest there times the share of its followers;
    each category passes on to its ``neighbours`` most frequent followers.  Users for whom
    fewer than ``k`` are found get the most wanted categories of all; ``learned`` tells which.
    """
    interest = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for pair in INTEREST.items() for x in pair]), F.col("behavior")), F.lit(0.0))
    c = clicks(spark, root).select("user_id", "category_id", interest.alias("interest"), "timestampin", "record_id",
                                   window_number(F.col("timestampin"), 60 * MINUTE_MS).alias("hour"))
    hour = Window.partitionBy("user_id", "hour")
    pairs = c.withColumn("before", F.lag("category_id").over(hour.orderBy("timestampin", "record_id"))).withColumn(
        "weight", F.col("interest") / F.sqrt(F.count(F.lit(1)).over(hour))).filter("before <> category_id AND weight > 0")
    follows = pairs.groupBy("before", "category_id").agg(F.sum("weight").alias("weight"))
    best = top_k_per_group(follows, ["before"], neighbours, [F.desc("weight"), F.asc("category_id")])
    shares = best.withColumn("share", F.col("weight") / F.sum("weight").over(Window.partitionBy("before"))).select("before", F.col("category_id").alias("next"), "share")
    interests = checkpointed(c.groupBy("user_id", "category_id").agg(F.sum("interest").alias("interest")))
    tastes = interests.select("user_id", "category_id", F.log1p("interest").alias("taste"))
    learned = top_k_per_group(score_followers(tastes, shares, k), ["user_id"], k, [F.desc("score"), F.asc("category_id")])
    wanted = interests.groupBy("category_id").agg(F.sum("interest").alias("score")).orderBy(F.desc("score"), "category_id").limit(2 * k)
    popular = [row[0] for row in wanted.collect()]
    found = learned.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rank", "category_id", "score"))).alias("found"))
    every = tastes.select("user_id").distinct().join(found, "user_id", "left").withColumn("found", F.coalesce("found", F.array()))
    known = F.transform("found", lambda f: F.struct(f.category_id.alias("category_id"), f.score.alias("score"), F.lit(True).alias("learned")))
    more = F.transform(F.array_except(F.lit(popular or [""]), F.transform("found", lambda f: f.category_id)), lambda category: F.struct(
        category.alias("category_id"), F.lit(0.0).alias("score"), F.lit(False).alias("learned")))
    rows = every.select("user_id", F.posexplode(F.slice(F.concat(known, more), 1, k)).alias("rank", "r"))
    return rows.select("user_id", (F.col("rank") + 1).alias("rank"), "r.category_id", "r.score", "r.learned")


# Page views per user per 10 s of processing time, upserted into the page-view table -------------------

PAGE_VIEW_SCHEMA = "pvtime bigint, userId string, pvcount bigint"

PAGE_VIEW_QUERY = """
SELECT unix_millis(window(arrival_ts, '{size}').end) AS pvtime, user_id AS userId, count(*) AS pvcount
FROM {view}
GROUP BY window(arrival_ts, '{size}'), user_id
"""


def user_page_views(spark: SparkSession, root: str, upsert: Callable[[DataFrame], None] | None = None,
                    work_dir: str | None = None, size: str = "10 seconds", console_rows: int = 20,
                    source: DataFrame | None = None) -> DataFrame:
    """Clicks per user per processing-time window, labelled by window end, as a stream.

    ``source`` is any stream of raw clicks, by default the captured topic.  Each
    micro-batch is parsed once: its invalid lines go to the quarantine, and its
    valid clicks, registered as the table ``clicks``, are counted with SQL.  New
    totals of changed windows are printed and handed to ``upsert`` (for example an
    idempotent JDBC upsert keyed by ``(pvtime, userId)``).
    """
    folder = job_folder(spark, "user_page_views", work_dir)
    out = sub(folder, "out")

    def count(batch: DataFrame) -> DataFrame:
        valid_rows(batch, CLICK_COLUMNS).createOrReplaceTempView("clicks")
        return batch.sparkSession.sql(PAGE_VIEW_QUERY.format(size=size, view="clicks"))

    quarantine = Output("quarantine", project=lambda b: b.filter(F.col("status") == "invalid").select("record_id", "value", "reason"))
    views = CurrentTable(spark, sub(folder, "page_views"), PAGE_VIEW_SCHEMA, ["pvtime", "userId"])
    run_to_completion(tag_clicks(source if source is not None else stream(spark, root, "click_log")), out,
                      [quarantine, totals_output(views, count, upsert, console_rows)], sub(folder, "checkpoint"))
    return views.read()


USER_PAGE_VIEWS_SQL = f"""
SELECT (epoch_us(arrival_ts) // 10000000) * 10000 + 10000 AS pvtime, user_id AS userId, count(*) AS pvcount
FROM ({VALID_CLICKS_SQL}) GROUP BY 1, 2
"""


def upsert_rows(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Table contents after upserting ``updates`` into ``current``: updated rows replace stored ones by key.

    A left-anti join keeps the stored rows whose key was not updated; applying
    the same updates twice gives the same result.
    """
    kept = current.join(updates.select(*keys), keys, "left_anti")
    return updates.select(*current.columns).unionByName(kept)


def page_view_upsert(spark: SparkSession, root: str, read_store: Callable[[], DataFrame] | None = None,
                     upsert: Callable[[DataFrame], None] | None = None, work_dir: str | None = None,
                     source: DataFrame | None = None) -> DataFrame:
    """The page-view table after this run's page views are upserted into it.

    With ``upsert`` and ``read_store`` (the database table, written in place),
    the stream's upserts go to the table and its final contents are read back.
    Without them the merge is computed from the stored rows in ``pv_store``.
    """
    if upsert is not None and read_store is not None:
        user_page_views(spark, root, upsert=upsert, work_dir=work_dir, source=source)
        return read_store().select("pvtime", "user_id", "pvcount")
    views = user_page_views(spark, root, work_dir=work_dir, source=source).withColumnRenamed("userId", "user_id")
    return upsert_rows(table(spark, root, "pv_store"), views, ["pvtime", "user_id"])


PAGE_VIEW_UPSERT_SQL = f"""
WITH v AS (SELECT pvtime, userId AS user_id, pvcount FROM ({USER_PAGE_VIEWS_SQL}))
SELECT * FROM v
UNION ALL
SELECT s.pvtime, s.user_id, s.pvcount FROM pv_store s ANTI JOIN v ON s.pvtime = v.pvtime AND s.user_id = v.user_id
"""


def page_view_changelog_compaction(spark: SparkSession, root: str, snapshot_dir: str | None = None,
                                   changes: DataFrame | None = None) -> DataFrame:
    """Compact logged page-view totals to one current row per window and user, written as a snapshot table.

    A change with a larger ``change_id`` replaces earlier ones, also where its total is lower.
    ``changes`` is the log to merge, by default all of it.  With the ``snapshot_dir`` of an
    earlier run they are merged into its snapshot, in any order.
    """
    log = changes if changes is not None else table(spark, root, "pv_changelog")
    return merge_into_snapshot(log.select("pvtime", "user_id", "pvcount", "change_id"), job_folder(spark, "page_views", snapshot_dir),
                               ["pvtime", "user_id"], "change_id")


PAGE_VIEW_CHANGELOG_COMPACTION_SQL = """
SELECT pvtime, user_id, arg_max(pvcount, change_id) AS pvcount, max(change_id) AS change_id FROM pv_changelog GROUP BY pvtime, user_id
"""


def user_pv_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Page-view table rolled up to users and hours (a window ending at ``pvtime`` belongs to the hour of ``pvtime - 1``)."""
    pv = table(spark, root, "pv_store").withColumn("hour_start_ms", hour_start_ms(F.col("pvtime") - 1))
    return pv.groupBy("user_id", "hour_start_ms").agg(F.count(F.lit(1)).alias("windows"),
                                                       F.sum("pvcount").alias("pvcount"))


USER_PV_HOURLY_ROLLUP_SQL = """
SELECT user_id, (pvtime - 1) - ((pvtime - 1) % 3600000 + 3600000) % 3600000 AS hour_start_ms,
       count(*) AS windows, CAST(sum(pvcount) AS BIGINT) AS pvcount
FROM pv_store GROUP BY 1, 2
"""

