"""Chat conversations as training texts that fit a token budget.

A running sum of the tokens of a conversation's turns cuts it between turns.
Every window after the first starts with the system turn and the last turns
before the window, as far as they fit a history allowance.  Only assistant turns
that are new in a window are trained on, so each counts once.

The marks of the template can occur inside texts.  There they are broken by a
backslash after their first character, and backslashes are doubled, which
``read_turns`` reverts.  All steps are Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A turn is written as ``[INST] role [/INST]text</s>``.
_MARKS = r"([<\[])(/?(?:s>|INST\]))"
_TURN = r"(?s)\[INST\] (.*?) \[/INST\](.*?)</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _MARKS, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def count_tokens(text: Column) -> Column:
    """Words and punctuation marks, with four more for a turn's own marks."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]")) + 4


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 256, conv: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """``(conv, window, formatted, targets, repeated_chars)``: one row per window, windows counted from 0 with gaps.

    ``targets`` lists start (from 0) and length, in characters, of the texts to
    train on; the first ``repeated_chars`` characters repeat earlier windows.
    A window holds at most ``budget`` tokens unless one turn or the system turn is
    too long by itself; such a turn is kept whole.  A system turn counts as such
    if it comes first.  Turns are ordered by number, then role and text, so ties
    and repeated rows have a fixed place; null roles and texts count as empty.
    """
    ordered = Window.partitionBy("conv").orderBy("turn", "role", "text")
    rows = turns.select(F.col(conv).alias("conv"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("tokens", count_tokens(F.col("text")).cast("bigint")).select(
        "*", F.row_number().over(ordered).alias("place"),
        (F.sum("tokens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")).alias("before"),
        F.first(F.when(F.col("role") == "system", F.struct("role", "text", "tokens"))).over(
            ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("system"))
    room = F.greatest(F.lit(budget - history) - F.coalesce(F.col("system.tokens"), F.lit(0)), F.lit(1))
    first_slice, last_slice = F.floor(F.col("before") / room), F.floor((F.col("before") + F.col("tokens") - 1) / room)
    # a turn across the border of two slices of the running sum has a window of its own
    rows = rows.withColumn("window", 2 * first_slice + (first_slice != last_slice).cast("int"))
    # the windows that start within the history allowance after this turn
    later = Window.partitionBy("conv").orderBy("before").rangeBetween(1, history)
    rows = rows.withColumn("next", F.array_except(F.collect_set(F.struct("window")).over(later), F.array(F.struct("window"))))
    written = F.concat(F.lit("[INST] "), escape(F.col("role")), F.lit(" [/INST]"), escape(F.col("text")), F.lit("</s>"))
    own = rows.select("conv", "window", F.lit(2).alias("kind"), "place", written.alias("turn"), F.when(
        F.col("role") == "assistant", F.length(escape(F.col("text")))).alias("target"))
    is_system = (F.col("place") == 1) & F.col("system").isNotNull()
    repeated = rows.filter(~is_system).select("conv", F.explode("next.window").alias("window"), F.lit(1).alias("kind"), "place",
                                              written.alias("turn"), F.lit(None).cast("int").alias("target"))
    system = rows.filter(F.col("system").isNotNull() & (F.col("window") > 0)).groupBy("conv", "window").agg(
        F.lit(0).alias("kind"), F.lit(0).alias("place"), F.first("system").alias("s")).select("conv", "window", "kind", "place", F.concat(
            F.lit("[INST] system [/INST]"), escape(F.col("s.text")), F.lit("</s>")).alias("turn"), F.lit(None).cast("int").alias("target"))
    parts = own.unionByName(repeated).unionByName(system)
    inside = Window.partitionBy("conv", "window").orderBy("kind", "place").rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.withColumn("end", F.sum(F.length("turn")).over(inside))
    return parts.groupBy("conv", "window").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("kind", "place", "turn"))), lambda x: x["turn"]), "").alias("formatted"),
        F.array_sort(F.collect_list(F.when(F.col("target").isNotNull(), F.struct(
            (F.col("end") - F.length(F.lit("</s>")) - F.col("target")).alias("start"), F.col("target").alias("length"))))).alias("targets"),
        F.coalesce(F.sum(F.when(F.col("kind") < 2, F.length("turn"))), F.lit(0)).alias("repeated_chars")).withColumnRenamed("conv", conv)


def read_turns(windows: DataFrame, conv: str = "conv_id") -> DataFrame:
    """``(conv, n_turns, turns, targets, formatted_chars)`` read back from formatted windows.

    ``turns`` holds role, newline, text and newline of every turn in order, each
    once; ``targets`` all text to train on.
    """
    new = F.expr("substring(formatted, CAST(repeated_chars AS INT) + 1)")
    parsed = windows.select(conv, "window", F.length("formatted").alias("chars"), F.arrays_zip(
        F.regexp_extract_all(new, F.lit(_TURN), F.lit(1)).alias("role"), F.regexp_extract_all(new, F.lit(_TURN), F.lit(2)).alias("text")).alias("found"),
        F.array_join(F.transform("targets", lambda t: unescape(F.substring(F.col("formatted"), (t["start"] + 1).cast("int"), t["length"]))), "").alias("target"))
    parsed = parsed.withColumn("turns", F.array_join(F.transform("found", lambda t: F.concat(
        unescape(t["role"]), F.lit("\n"), unescape(t["text"]), F.lit("\n"))), ""))
    whole = F.array_sort(F.collect_list(F.struct("window", "turns", "target")))
    return parsed.groupBy(conv).agg(F.sum(F.size("found")).alias("n_turns"), whole.alias("all"), F.sum("chars").alias("formatted_chars")).select(
        conv, "n_turns", F.array_join("all.turns", "").alias("turns"), F.array_join("all.target", "").alias("targets"), "formatted_chars")
