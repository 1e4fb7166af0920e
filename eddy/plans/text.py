"""Jobs over text lines from sockets and files (table ``text_lines``).

Word jobs lower-case lines and keep runs of ASCII letters, digits and
underscore; token jobs split at single separators Java-style and keep case.
Counts are partial aggregates, so frequent words are pre-summed per task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eddy.functions.text import WORD_PATTERN, word_tokens
from eddy.operators import sketches
from eddy.operators.tokenize import count_by, explode_commas, explode_spaces, explode_whitespace, explode_words
from eddy.operators.topk import top_k
from eddy.operators.windows import windowed_counts
from eddy.operators.routing import keyed, with_prefix
from eddy.plans.common import checkpointed, job_folder, stream, sub, table
from eddy.plans.sql_common import WORDS_SQL, java_split_sql
from eddy.sinks.files import delimited_line, write_lines, write_lines_counted
from eddy.sinks.lists import push_to_lists
from eddy.streaming.batches import Output, read_committed, run_to_completion, run_to_files
from eddy.streaming.current import CurrentTable
from eddy.streaming.stateful import counts_with_carry, expand_counts, new_counts_output
from eddy.streaming.totals import totals_output

WHITESPACE_SQL = "[ \\t\\n\\x0B\\f\\r]"
SPACE_TOKENS_SQL = f"SELECT unnest({java_split_sql('line', ' ', ' ')}) AS word FROM text_lines"


def words(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return explode_words(lines, "line", "word", keep)


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(word, cnt)`` over all lines, repeated lines included."""
    return count_by(words(table(spark, root, "text_lines")), ["word"])


def word_count(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Count words and write them as ``word count`` text lines; returns the written counts."""
    folder = job_folder(spark, "word_count", out_dir)
    path = sub(folder, "word_counts")
    write_lines(word_counts(spark, root), delimited_line(["word", "cnt"], " "), path)
    parts = F.split(F.col("value"), " ")
    return spark.read.text(path).select(parts[0].alias("word"), parts[1].cast("bigint").alias("cnt"))


WORD_COUNT_SQL = f"SELECT word, count(*) AS cnt FROM ({WORDS_SQL}) GROUP BY word"


def top_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word, with their rank."""
    best = top_k(word_counts(spark, root), k, [F.col("cnt").desc(), F.col("word").asc()])
    return best.select(F.col("rank").cast("int"), "word", "cnt")


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM ({WORD_COUNT_SQL}) ORDER BY cnt DESC, word LIMIT 20
"""


def word_count_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per line source (``socket`` or ``file``)."""
    return count_by(words(table(spark, root, "text_lines"), ["source"]), ["source", "word"])


WORD_COUNT_BY_SOURCE_SQL = """
SELECT source, word, count(*) AS cnt
FROM (SELECT source, unnest(regexp_extract_all(lower(line), '[a-z0-9_]+')) AS word FROM text_lines)
GROUP BY source, word
"""


def token_count(spark: SparkSession, root: str) -> DataFrame:
    """Counts of space-separated tokens, case and punctuation kept."""
    return count_by(explode_spaces(table(spark, root, "text_lines"), "line"), ["word"])


TOKEN_COUNT_SQL = f"SELECT word, count(*) AS cnt FROM ({SPACE_TOKENS_SQL}) GROUP BY word"


def filtered_token_count(spark: SparkSession, root: str, exclude: str = "not") -> DataFrame:
    """Token counts over the lines that do not contain ``exclude`` (case-sensitive substring)."""
    lines = table(spark, root, "text_lines").filter(~F.col("line").contains(exclude))
    return count_by(explode_spaces(lines, "line"), ["word"])


FILTERED_TOKEN_COUNT_SQL = f"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest({java_split_sql('line', ' ', ' ')}) AS word FROM text_lines WHERE NOT contains(line, 'not'))
GROUP BY word
"""


def counted_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every line unchanged to text files and report the number written (counted in the same pass)."""
    folder = job_folder(spark, "counted_export", out_dir)
    written = write_lines_counted(table(spark, root, "text_lines"), F.col("line"), sub(folder, "lines"))
    return spark.createDataFrame([(written,)], "num_lines bigint")


COUNTED_EXPORT_SQL = "SELECT count(*) AS num_lines FROM text_lines"


def distinct_words_approx(spark: SparkSession, root: str) -> DataFrame:
    """Exact word occurrences and an approximate distinct-word count (HyperLogLog++, 0.5% rsd)."""
    w = words(table(spark, root, "text_lines"))
    return w.agg(F.count(F.lit(1)).alias("words"),
                 sketches.approx_distinct(F.col("word"), 0.005).alias("distinct_est"))


def word_heavy_hitters_approx(spark: SparkSession, root: str, support: float = 0.001) -> DataFrame:
    """Words making up at least ``support`` of all word occurrences, with their counts.

    Counts come from one partial aggregate; the total is a single scalar, so
    the threshold filter needs no join.  Counts are exact, which is within any
    error allowance.
    """
    counts = checkpointed(word_counts(spark, root))
    total = counts.agg(F.sum("cnt")).first()[0] or 0
    return counts.filter(F.col("cnt") >= F.lit(support * total)).select("word", F.col("cnt").alias("est_cnt"))


def text_search_index(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Index text sessions by word: occurrences, first line, and a weight that is higher the fewer sessions hold the word.

    The weight is occurrences times ``ln(all sessions / sessions with the word)``.  Lines sent
    twice count once.  The index is written as a table ordered by word and session; a very
    common word is spread over several files.  ``search_index`` reads it.
    """
    lines = table(spark, root, "text_lines").select("session_id", "line_no", "line").dropDuplicates(["session_id", "line_no"])
    held = lines.select("session_id", "line_no", F.explode(word_tokens(F.col("line"))).alias("word")).groupBy("word", "session_id").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("line_no").alias("first_line"))
    spread = held.groupBy("word").agg(F.count(F.lit(1)).alias("sessions"))
    total = table(spark, root, "text_lines").agg(F.countDistinct("session_id").cast("double")).scalar()
    index = held.join(spread, "word").select("word", "session_id", "occurrences", "first_line", "sessions",
                                             (F.col("occurrences") * F.log(total / F.col("sessions"))).alias("weight"))
    path = sub(job_folder(spark, "text_search_index", out_dir), "index")
    index.repartitionByRange("word", "session_id").sortWithinPartitions("word", "session_id").write.parquet(path)
    return spark.read.parquet(path)


TEXT_SEARCH_INDEX_SQL = """
WITH l AS (SELECT DISTINCT session_id, line_no, line FROM text_lines),
w AS (SELECT word, session_id, count(*) AS occurrences, min(line_no) AS first_line
      FROM (SELECT session_id, line_no, unnest(regexp_extract_all(lower(line), '[a-z0-9_]+')) AS word FROM l) GROUP BY 1, 2)
SELECT word, session_id, occurrences, first_line, sessions, occurrences * ln((SELECT count(DISTINCT session_id) FROM text_lines) / sessions) AS weight
FROM (SELECT *, count(*) OVER (PARTITION BY word) AS sessions FROM w)
"""


def search_index(index: DataFrame, text: str, k: int = 10) -> DataFrame:
    """The ``k`` sessions that best match the words of ``text``: all words count, by their weight.

    Only the parts of the index that can hold one of the words are read.
    """
    words_asked = sorted(set(re.findall(WORD_PATTERN, text.lower())))
    found = index.filter(F.col("word").isin(words_asked)).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("words"), F.sum("weight").alias("score"), F.min("first_line").alias("first_line"))
    return found.orderBy(F.desc("words"), F.desc("score"), "session_id").limit(k)


# Streams -------------------------------------------------------------------------------------------

def stream_prefix(spark: SparkSession, root: str, work_dir: str | None = None, console_rows: int = 20, source: DataFrame | None = None) -> DataFrame:
    """Stream the lines with the prefix ``testCollection_``; printed to the console and kept."""
    folder = job_folder(spark, "stream_prefix", work_dir)
    prefixed = with_prefix(source if source is not None else stream(spark, root, "text_lines"), "line", "testCollection_")
    run_to_files({"values": prefixed}, sub(folder, "out"), sub(folder, "checkpoint"))
    values = spark.read.schema(prefixed.schema).parquet(sub(folder, "out/values"))
    if console_rows:
        values.show(console_rows, truncate=False)
    return values


STREAM_PREFIX_SQL = "SELECT 'testCollection_' || line AS value FROM text_lines"

LIST_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": "key", "type": "string", "nullable": True, "metadata": {}},
    {"name": "value", "type": "string", "nullable": True, "metadata": {}}]})


def stream_list_push(spark: SparkSession, root: str, client_factory, list_key: str = "l_words",
                     work_dir: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Push every streamed line onto the list ``list_key`` (at least once) and return the pushed entries."""
    folder = job_folder(spark, "stream_list_push", work_dir)
    entries = keyed(source if source is not None else stream(spark, root, "text_lines"), list_key, "line")
    push = Output("pushed", action=lambda batch: push_to_lists(batch, client_factory))
    run_to_completion(entries, sub(folder, "out"), [push], sub(folder, "checkpoint"))
    return read_committed(spark, sub(folder, "out"), "pushed", LIST_SCHEMA)


STREAM_LIST_PUSH_SQL = "SELECT 'l_words' AS key, line AS value FROM text_lines"

RUNNING_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": "word", "type": "string", "nullable": True, "metadata": {}},
    {"name": "cnt", "type": "long", "nullable": True, "metadata": {}}]})


def running_word_count(spark: SparkSession, root: str, work_dir: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Every comma-separated token with its running count (1, 2, ...), totals kept across restarts."""
    folder = job_folder(spark, "running_word_count", work_dir)
    out = sub(folder, "out")
    counts = CurrentTable(spark, sub(folder, "counts"), "word string, cnt bigint", ["word"])
    tokens = explode_commas(source if source is not None else stream(spark, root, "text_lines"), "line")
    run_to_completion(tokens, out, [Output("rows", project=expand_counts), new_counts_output(counts)],
                      sub(folder, "checkpoint"), prepare=counts_with_carry(counts))
    return read_committed(spark, out, "rows", RUNNING_SCHEMA)


RUNNING_WORD_COUNT_SQL = f"""
SELECT word, row_number() OVER (PARTITION BY word) AS cnt
FROM (SELECT unnest({java_split_sql('line', ',', ',')}) AS word FROM text_lines)
"""


def running_word_totals(spark: SparkSession, root: str, work_dir: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Final running total per comma-separated token of a stream of lines."""
    folder = job_folder(spark, "running_word_totals", work_dir)
    totals = CurrentTable(spark, sub(folder, "totals"), "word string, cnt bigint", ["word"])
    tokens = explode_commas(source if source is not None else stream(spark, root, "text_lines"), "line")
    run_to_completion(tokens, sub(folder, "out"), [totals_output(totals, lambda b: count_by(b, ["word"]))], sub(folder, "checkpoint"))
    return totals.read()


RUNNING_WORD_TOTALS_SQL = f"""
SELECT word, count(*) AS cnt FROM (SELECT unnest({java_split_sql('line', ',', ',')}) AS word FROM text_lines)
GROUP BY word
"""

def _windowed_word_stream(spark, root, job, tokens_of, size_ms, slide_ms, work_dir, console_rows, source):
    folder = job_folder(spark, job, work_dir)
    counts = CurrentTable(spark, sub(folder, "counts"), "window_start_ms bigint, window_end_ms bigint, word string, cnt bigint",
                          ["window_start_ms", "window_end_ms", "word"])
    tokens = tokens_of(source if source is not None else stream(spark, root, "text_lines"))
    output = totals_output(counts, lambda b: windowed_counts(b, F.col("arrival_ts"), size_ms, ["word"], slide_ms), console_rows=console_rows)
    run_to_completion(tokens, sub(folder, "out"), [output], sub(folder, "checkpoint"))
    return counts.read()


def tumbling_word_count(spark: SparkSession, root: str, size_ms: int = 5000, work_dir: str | None = None,
                        console_rows: int = 0, source: DataFrame | None = None) -> DataFrame:
    """Words per epoch-aligned arrival-time window of ``size_ms``, from a stream of lines."""
    return _windowed_word_stream(spark, root, "tumbling_word_count",
                                 lambda df: words(df, ["arrival_ts"]), size_ms, None, work_dir, console_rows, source)


TUMBLING_WORD_COUNT_SQL = """
SELECT ws AS window_start_ms, ws + 5000 AS window_end_ms, word, count(*) AS cnt
FROM (SELECT (epoch_us(arrival_ts) // 1000) - ((epoch_us(arrival_ts) // 1000) % 5000) AS ws,
             unnest(regexp_extract_all(lower(line), '[a-z0-9_]+')) AS word FROM text_lines)
GROUP BY ws, word
"""


def sliding_word_count(spark: SparkSession, root: str, size_ms: int = 2000, slide_ms: int = 1000,
                       work_dir: str | None = None, console_rows: int = 0, source: DataFrame | None = None) -> DataFrame:
    """Whitespace tokens per arrival-time window of ``size_ms`` starting every ``slide_ms``, as a stream."""
    return _windowed_word_stream(spark, root, "sliding_word_count",
                                 lambda df: explode_whitespace(df, "line", "word", ["arrival_ts"]),
                                 size_ms, slide_ms, work_dir, console_rows, source)


SLIDING_WORD_COUNT_SQL = f"""
WITH t AS (
  SELECT (epoch_us(arrival_ts) // 1000) - ((epoch_us(arrival_ts) // 1000) % 1000) AS s,
         unnest({java_split_sql('line', WHITESPACE_SQL)}) AS word FROM text_lines)
SELECT s - k * 1000 AS window_start_ms, s - k * 1000 + 2000 AS window_end_ms, word, count(*) AS cnt
FROM t, (SELECT unnest([0, 1]) AS k)
GROUP BY 1, 2, word
"""
