"""Reference SQL fragments (DuckDB dialect) shared by the jobs' reference queries.

They restate the parsing rules declaratively so the Spark jobs can be checked
against an independent engine over the same tables.
"""

# Tokens of a text split at each single space, Java-style: trailing empty tokens dropped,
# an empty text gives one empty token, a text of only spaces gives none.
def java_split_sql(col: str, sep_regex: str, sep_literal: str | None = None) -> str:
    stripped = f"regexp_replace({col}, '(?:{sep_regex})+$', '')"
    parts = (f"string_split({stripped}, '{sep_literal}')" if sep_literal is not None
             else f"string_split_regex({stripped}, '{sep_regex}')")
    return (f"(CASE WHEN {col} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
            f"ELSE {parts} END)")


def strict_long_sql(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END)"


def strict_int_sql(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END)"


def decimal_sql(expr: str) -> str:
    core = f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    pattern = "[\\x00-\\x20]*[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?[\\x00-\\x20]*"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({core} AS DOUBLE) END)"


WORDS_SQL = "SELECT unnest(regexp_extract_all(lower(line), '[a-z0-9_]+')) AS word FROM text_lines"

VALID_CLICKS_SQL = f"""
SELECT record_id, arrival_ts, t[1] AS user_id, t[2] AS item_id, t[3] AS category_id, t[4] AS behavior,
       TRY_CAST(TRY_CAST({strict_long_sql('t[5]')} AS HUGEINT) * 1000 AS BIGINT) AS timestampin
FROM (SELECT record_id, arrival_ts, {java_split_sql('value', ' ', ' ')} AS t FROM click_log WHERE value IS NOT NULL)
WHERE len(t) >= 5 AND TRY_CAST(TRY_CAST({strict_long_sql('t[5]')} AS HUGEINT) * 1000 AS BIGINT) IS NOT NULL
"""

VALID_READINGS_SQL = f"""
SELECT record_id, arrival_ts, {strict_long_sql('f[1]')} AS ts_ms, f[2] AS host, {strict_long_sql('f[3]')} AS value
FROM (SELECT record_id, arrival_ts, {java_split_sql('value', ',', ',')} AS f FROM host_readings
      WHERE value IS NOT NULL AND contains(value, ','))
WHERE len(f) >= 3 AND {strict_long_sql('f[1]')} IS NOT NULL AND {strict_long_sql('f[3]')} IS NOT NULL
"""

VALID_MESSAGES_SQL = """
SELECT record_id, arrival_ts,
       COALESCE(CASE WHEN json_type(value, '$.timeLong') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value->>'$.timeLong' AS BIGINT)
                     WHEN json_type(value, '$.timeLong') = 'VARCHAR' AND regexp_full_match(value->>'$.timeLong', '[+-]?[0-9]+')
                          THEN TRY_CAST(value->>'$.timeLong' AS BIGINT) END, 0) AS time_long,
       value->>'$.name' AS name, value->>'$.bizID' AS biz_id, value->>'$.time' AS time, value->>'$.message' AS message
FROM message_log
WHERE value IS NOT NULL AND NOT regexp_full_match(value, '[ \\t\\n\\r]*null[ \\t\\n\\r]*')
  AND json_valid(value) AND json_type(value) = 'OBJECT'
  AND (json_type(value, '$.timeLong') IS NULL OR json_type(value, '$.timeLong') = 'NULL'
       OR (json_type(value, '$.timeLong') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(value->>'$.timeLong' AS BIGINT) IS NOT NULL)
       OR (json_type(value, '$.timeLong') = 'VARCHAR' AND regexp_full_match(value->>'$.timeLong', '[+-]?[0-9]+')
           AND TRY_CAST(value->>'$.timeLong' AS BIGINT) IS NOT NULL))
"""

VALID_SEASON_LINES_SQL = f"""
SELECT file_name, line_no, f[1] AS season, f[2] AS player, f[3] AS play_num, {strict_int_sql('f[4]')} AS first_court,
       {decimal_sql('f[5]')} AS time, {decimal_sql('f[6]')} AS assists, {decimal_sql('f[7]')} AS steals,
       {decimal_sql('f[8]')} AS blocks, {decimal_sql('f[9]')} AS scores
FROM (SELECT file_name, line_no, {java_split_sql('line', ',', ',')} AS f FROM season_lines WHERE line IS NOT NULL)
WHERE len(f) >= 9 AND {strict_int_sql('f[4]')} IS NOT NULL AND {decimal_sql('f[5]')} IS NOT NULL
  AND {decimal_sql('f[6]')} IS NOT NULL AND {decimal_sql('f[7]')} IS NOT NULL AND {decimal_sql('f[8]')} IS NOT NULL
  AND {decimal_sql('f[9]')} IS NOT NULL
"""
