"""Ingest: raw message and line captures to typed rows.

Each parser returns every input row exactly once, tagged with ``status``:

* ``valid``   the row parses; the typed columns are filled
* ``dropped`` the row is discarded silently by design (for example a comma-free
              heartbeat reading, or a message that is the JSON literal ``null``)
* ``invalid`` the row is malformed and belongs in quarantine; ``reason`` says why

Keeping all three in one DataFrame lets a job write the typed table and the
quarantine table in a single pass over the input, and lets the reject counts
come from one aggregate.  Parsing is made of column expressions only, so it
stays inside whole-stage code generation and works unchanged on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.parse import (decimal_double, is_json_null_literal, looks_like_json_object,
                                  strict_int, strict_long)
from eddy.functions.text import java_split

VALID = "valid"
DROPPED = "dropped"
INVALID = "invalid"

CLICK_COLUMNS = ["record_id", "arrival_ts", "user_id", "item_id", "category_id", "behavior", "timestampin"]
READING_COLUMNS = ["record_id", "arrival_ts", "ts_ms", "host", "value"]
MESSAGE_COLUMNS = ["record_id", "arrival_ts", "time_long", "name", "biz_id", "time", "message"]
SEASON_COLUMNS = ["file_name", "line_no", "season", "player", "play_num", "first_court",
                  "time", "assists", "steals", "blocks", "scores"]

# Fields of a JSON message; timeLong is read as text so that integer, quoted and
# other forms can be told apart, and unparsable input lands in _corrupt_record.
MESSAGE_JSON_SCHEMA = ("timeLong STRING, name STRING, bizID STRING, time STRING, message STRING, "
                       "_corrupt_record STRING")
MESSAGE_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
}


def _status(*rules: tuple[Column, str, str]) -> tuple[Column, Column]:
    """Fold ``(condition, status, reason)`` rules, first match wins, into status and reason columns."""
    status = F.lit(VALID)
    reason = F.lit(None).cast("string")
    for cond, st, why in reversed(rules):
        status = F.when(cond, F.lit(st)).otherwise(status)
        reason = F.when(cond, F.lit(why)).otherwise(reason)
    return status, reason


def tag_clicks(raw: DataFrame) -> DataFrame:
    """Parse ``userId itemId categoryId behavior epochSeconds`` click lines.

    Split at each single space (trailing empty tokens dropped).  Valid with at
    least five tokens where the fifth is a base-10 integer whose value times
    1000 fits in 64 bits; ``timestampin`` is that product (epoch ms).  Extra
    tokens are ignored.  Null values are invalid.
    """
    step = raw.select("record_id", "arrival_ts", "value", java_split(F.col("value"), " ").alias("_t"))
    step = step.select("*", F.try_multiply(strict_long(F.get("_t", 4)), F.lit(1000).cast("bigint")).alias("_ms"))
    status, reason = _status(
        (F.col("value").isNull(), INVALID, "null_value"),
        (F.size("_t") < 5, INVALID, "too_few_fields"),
        (F.col("_ms").isNull(), INVALID, "bad_time"),
    )
    return step.select(
        "record_id", "arrival_ts", "value", status.alias("status"), reason.alias("reason"),
        F.get("_t", 0).alias("user_id"), F.get("_t", 1).alias("item_id"),
        F.get("_t", 2).alias("category_id"), F.get("_t", 3).alias("behavior"),
        F.col("_ms").alias("timestampin"),
    )


def tag_readings(raw: DataFrame) -> DataFrame:
    """Parse ``epochMillis,host,freeBytes`` readings.

    Null and comma-free values are dropped.  Others split at each comma
    (trailing empty fields dropped) and are valid with at least three fields
    whose first and third are base-10 integers that fit in 64 bits.
    """
    step = raw.select("record_id", "arrival_ts", "value", java_split(F.col("value"), ",").alias("_f"))
    step = step.select("*", strict_long(F.get("_f", 0)).alias("_ts"), strict_long(F.get("_f", 2)).alias("_v"))
    status, reason = _status(
        (F.col("value").isNull(), DROPPED, "null_value"),
        (~F.col("value").contains(","), DROPPED, "no_comma"),
        (F.size("_f") < 3, INVALID, "too_few_fields"),
        (F.col("_ts").isNull(), INVALID, "bad_time"),
        (F.col("_v").isNull(), INVALID, "bad_value"),
    )
    return step.select(
        "record_id", "arrival_ts", "value", status.alias("status"), reason.alias("reason"),
        F.col("_ts").alias("ts_ms"), F.get("_f", 1).alias("host"), F.col("_v").alias("value_bytes"),
    ).withColumnRenamed("value", "raw_value").withColumnRenamed("value_bytes", "value")


def _single_value(text: Column) -> Column:
    """Whether ``text`` is one JSON value with nothing after it: followed by a 0 in an array, it gives two elements."""
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>")
    # all after the first element; naming the parsed array once parses it once
    return F.coalesce(F.slice(elements, 2, 2) == F.array(F.lit("0")), F.lit(False))


def tag_messages(raw: DataFrame) -> DataFrame:
    """Parse JSON messages with fields timeLong, name, bizID, time and message.

    Null values and the literal ``null`` are dropped.  Anything that is not a
    single JSON object is invalid.  ``time_long`` is ``timeLong`` when that is
    a JSON integer or a string holding only a base-10 integer, 0 when missing
    or null; any other form is invalid.  Field names are case-sensitive.
    """
    # failing to parse costs far more than parsing, and text without a brace has no fields
    parsed = F.when(F.col("value").contains("{"), F.from_json("value", MESSAGE_JSON_SCHEMA, MESSAGE_JSON_OPTIONS))
    step = raw.select("record_id", "arrival_ts", "value", parsed.alias("_j"))
    step = step.select("record_id", "arrival_ts", "value", "_j.*")
    step = step.select("*", strict_long(F.col("timeLong")).alias("_tl"))
    status, reason = _status(
        (F.col("value").isNull(), DROPPED, "null_value"),
        (is_json_null_literal(F.col("value")), DROPPED, "null_literal"),
        (~looks_like_json_object(F.col("value")) | F.col("_corrupt_record").isNotNull() | ~_single_value(F.col("value")),
         INVALID, "not_json_object"),
        (F.col("timeLong").isNotNull() & F.col("_tl").isNull(), INVALID, "bad_time"),
    )
    return step.select(
        "record_id", "arrival_ts", "value", status.alias("status"), reason.alias("reason"),
        F.coalesce(F.col("_tl"), F.lit(0).cast("bigint")).alias("time_long"),
        "name", F.col("bizID").alias("biz_id"), "time", "message",
    ).withColumnRenamed("value", "raw_value")


def tag_season_lines(raw: DataFrame) -> DataFrame:
    """Parse ``season,player,play_num,first_court,time,assists,steals,blocks,scores`` lines.

    Split at each comma without quoting (trailing empty fields dropped).
    Valid with at least nine fields, field four a 32-bit integer and fields
    five to nine decimal numbers.  The first three fields stay text, unchanged.
    """
    step = raw.select("file_name", "line_no", "line", java_split(F.col("line"), ",").alias("_f"))
    nums = [decimal_double(F.get("_f", i)).alias(f"_d{i}") for i in range(4, 9)]
    step = step.select("*", strict_int(F.get("_f", 3)).alias("_fc"), *nums)
    bad_number = F.lit(False)
    for i in range(4, 9):
        bad_number = bad_number | F.col(f"_d{i}").isNull()
    status, reason = _status(
        (F.col("line").isNull(), INVALID, "null_line"),
        (F.size("_f") < 9, INVALID, "too_few_fields"),
        (F.col("_fc").isNull(), INVALID, "bad_first_court"),
        (bad_number, INVALID, "bad_number"),
    )
    return step.select(
        "file_name", "line_no", "line", status.alias("status"), reason.alias("reason"),
        F.get("_f", 0).alias("season"), F.get("_f", 1).alias("player"), F.get("_f", 2).alias("play_num"),
        F.col("_fc").alias("first_court"), F.col("_d4").alias("time"), F.col("_d5").alias("assists"),
        F.col("_d6").alias("steals"), F.col("_d7").alias("blocks"), F.col("_d8").alias("scores"),
    )


#: Formats that messages of a mixed topic may have, in the order in which they are tried, with the columns of each.
KINDS = {
    "message": (tag_messages, ["time_long", "name", "biz_id", "time", "message"]),
    "click": (tag_clicks, ["user_id", "item_id", "category_id", "behavior", "timestampin"]),
    "reading": (tag_readings, ["ts_ms", "host", "value"]),
}


def recognise(raw: DataFrame) -> DataFrame:
    """Tell by their format alone what messages of a mixed topic are.

    ``raw`` has ``source, record_id, arrival_ts, value``.  Every row comes back with ``kind``,
    the first of ``KINDS`` it is a valid row of, else ``unknown``, with the parsed columns in
    a struct named like the kind and with ``raw_value``.  A later format is tried only on rows
    that no earlier one fits.
    """
    # the parsers hand record_id through unchanged, so it carries what is known of a row
    rows = raw.select(F.struct("source", "record_id", F.col("value").alias("raw_value")).alias("record_id"), "arrival_ts", "value")
    for kind, (tag, columns) in KINDS.items():
        tagged = tag(rows)
        fits, text = F.col("status") == VALID, "raw_value" if "raw_value" in tagged.columns else "value"
        rows = tagged.select(F.struct("record_id.*", F.when(fits, F.struct(*columns)).alias(kind)).alias("record_id"), "arrival_ts",
                             F.when(~fits, F.col(text)).alias("value"))
    kind = F.coalesce(*[F.when(F.col(f"record_id.{kind}").isNotNull(), F.lit(kind)) for kind in KINDS], F.lit("unknown"))
    return rows.select("record_id.*", "arrival_ts", kind.alias("kind"))


def valid_rows(tagged: DataFrame, columns: list[str]) -> DataFrame:
    """The typed rows of a tagged ingest."""
    return tagged.filter(F.col("status") == VALID).select(*columns)


def quarantined_rows(tagged: DataFrame, id_columns: list[str], raw_column: str) -> DataFrame:
    """The malformed rows of a tagged ingest with their ids, raw text and reason."""
    return tagged.filter(F.col("status") == INVALID).select(*id_columns, raw_column, "reason")


def valid_clicks(raw: DataFrame) -> DataFrame:
    return valid_rows(tag_clicks(raw), CLICK_COLUMNS)


def valid_readings(raw: DataFrame) -> DataFrame:
    return valid_rows(tag_readings(raw), READING_COLUMNS)


def valid_messages(raw: DataFrame) -> DataFrame:
    return valid_rows(tag_messages(raw), MESSAGE_COLUMNS)


def valid_season_lines(raw: DataFrame) -> DataFrame:
    return valid_rows(tag_season_lines(raw), SEASON_COLUMNS)


def status_counts(tagged: DataFrame) -> DataFrame:
    """One row of ``total, valid, dropped, invalid`` for a tagged ingest (one partial aggregate)."""
    def n(st: str) -> Column:
        return F.count(F.when(F.col("status") == st, 1))
    return tagged.agg(F.count(F.lit(1)).alias("total"), n(VALID).alias("valid"),
                      n(DROPPED).alias("dropped"), n(INVALID).alias("invalid"))
