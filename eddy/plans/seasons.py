"""Jobs over exported season-statistics CSV lines (table ``season_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.ingest import SEASON_COLUMNS, VALID, tag_season_lines, valid_season_lines
from eddy.plans.common import job_folder, sub, table, write_tagged
from eddy.plans.sql_common import VALID_SEASON_LINES_SQL
from eddy.sources.tables import first_of_equal_files, read_whole_lines


def season_stats(spark: SparkSession, root: str) -> DataFrame:
    return valid_season_lines(table(spark, root, "season_lines"))


def season_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse lines into nine typed fields; write typed rows and quarantined lines in one pass."""
    folder = job_folder(spark, "season_ingest", out_dir)
    return write_tagged(tag_season_lines(table(spark, root, "season_lines")), folder, SEASON_COLUMNS, "line")


SEASON_INGEST_SQL = VALID_SEASON_LINES_SQL

# The top-3 statement run over the parsed lines, registered as the table `score`.
TOP_GROUPS_QUERY = """
SELECT player, count(season) AS num
FROM score
GROUP BY player
ORDER BY num DESC, player ASC
LIMIT {k}
"""


def top_groups(spark: SparkSession, root: str, k: int = 3, view: str = "score") -> DataFrame:
    """The ``k`` players with the most valid season lines, by a SQL query over the parsed lines as a named table.

    Invalid lines are quarantined by the ingest.

    The sort is planned as a per-task top-k; ties are broken by player name.
    """
    season_ingest(spark, root).createOrReplaceTempView(view)
    return spark.sql(TOP_GROUPS_QUERY.format(k=k).replace("FROM score", f"FROM {view}"))


TOP_GROUPS_SQL = f"""
SELECT player, count(season) AS num FROM ({VALID_SEASON_LINES_SQL}) GROUP BY player ORDER BY num DESC, player LIMIT 3
"""


def player_career_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per player: valid lines, distinct seasons, mean and best points per game."""
    return season_stats(spark, root).groupBy("player").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("season").alias("seasons"),
        F.avg("scores").alias("mean_scores"), F.max("scores").alias("best_scores"))


PLAYER_CAREER_TOTALS_SQL = f"""
SELECT player, count(*) AS lines, count(DISTINCT season) AS seasons, avg(scores) AS mean_scores, max(scores) AS best_scores
FROM ({VALID_SEASON_LINES_SQL}) GROUP BY player
"""


def season_leaders(spark: SparkSession, root: str) -> DataFrame:
    """The top scorer of every season; equal scores go to the smallest player name.

    ``min_by`` over ``(-scores, player)`` is a partial aggregate, so a season
    with very many lines is reduced per task before the shuffle.
    """
    s = season_stats(spark, root)
    best = F.min_by(F.struct("player", "scores"), F.struct((-F.col("scores")).alias("neg"), F.col("player")))
    return s.groupBy("season").agg(best.alias("_b")).select("season", "_b.player", "_b.scores")


SEASON_LEADERS_SQL = f"""
SELECT season, arg_min(player, (-scores, player)) AS player, max(scores) AS scores
FROM ({VALID_SEASON_LINES_SQL}) GROUP BY season
"""


def season_file_load(spark: SparkSession, files: str, out_dir: str | None = None) -> DataFrame:
    """Load season lines from the text files below ``files`` into one row per season and player.

    Files with equal text count once.  Lines are used if they parse and give 1 to 1,000,000
    games as digits; the others go to the quarantine with their file.  ``points_per_game``
    weighs each line by its games.  The summary is written as a table.
    """
    folder = job_folder(spark, "season_file_load", out_dir)
    lines = read_whole_lines(spark, files)
    kept = lines.join(first_of_equal_files(lines), "file", "left_semi")
    # a carriage return inside a line starts a new one
    split = kept.select(F.col("file").alias("file_name"), F.col("number").alias("line_no"), F.explode(F.split("line", "\r")).alias("line"))
    digits = F.regexp_extract("play_num", r"\A0*([0-9]{1,7})\z", 1)
    games = F.when((F.col("status") == VALID) & digits.try_cast("bigint").between(1, 1_000_000), digits.try_cast("bigint"))
    tagged = tag_season_lines(split).withColumn("games", games).withColumn("used", F.col("games").isNotNull())
    path = sub(folder, "lines")
    tagged.select("file_name", "season", "player", "games", "scores", "used", F.when(~F.col("used"), F.col("line")).alias("line"),
                  F.when(~F.col("used"), F.coalesce("reason", F.lit("bad_games"))).alias("reason")).write.partitionBy("used").parquet(path)
    summary = spark.read.parquet(path).filter("games IS NOT NULL").groupBy("season", "player").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("games").alias("games"), (F.sum(F.col("scores") * F.col("games")) / F.sum("games")).alias("points_per_game"))
    summary.write.parquet(sub(folder, "summary"))
    return spark.read.parquet(sub(folder, "summary"))
