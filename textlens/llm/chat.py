"""Chat formatting: conversations as training windows within a token budget.

A window is text of marked turns. It holds the system turn, a little history, and new
turns. Every turn is new in exactly one window; only new assistant turns are learned from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

# A turn of up to one in this many parts of a window's room is short: it never needs a window of its own.
SHORT = 8


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|`` (and into what looks escaped), so no mark is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Windows of every conversation: ``conv_id, window, text, loss, n_repeated``.

    ``turns`` has ``conv_id, turn, role, text``. Turns come in order of ``turn`` (null
    last), then role and text; null roles and texts are empty. A turn is taken to have a
    token for every four bytes and four for its marks. Running sums of those tokens deal
    the turns into windows: a window's new turns and repeated ``history`` stay within the
    budget, but for a turn that is longer by itself and gets its own window. A first turn
    with role ``system`` opens every window. ``loss`` lists the spans of ``text`` (start,
    length, in code points) to learn from; ``n_repeated`` turns come first and are not new.
    """
    in_order = [F.col("turn").asc_nulls_last(), "role", "text"]
    conversation = Window.partitionBy("conv_id")
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("n", F.row_number().over(conversation.orderBy(*in_order)))
            .withColumn("tokens", F.ceil(F.octet_length("text") / 4) + 4)
            .withColumn("end", F.sum("tokens").over(conversation.orderBy("n")))
            .withColumn("start", F.col("end") - F.col("tokens"))
            .withColumn("is_system", (F.col("n") == 1) & (F.col("role") == "system"))
            .withColumn("system", F.max(F.when(F.col("is_system"), F.col("tokens")).otherwise(0)).over(conversation)))
    room = F.greatest(F.lit(budget - history) - F.col("system"), F.lit(SHORT))
    # A window takes the turns that start in its stretch. The last one may reach over the end by what is
    # left free for it; a longer one that crosses the end gets a window of its own.
    spare = F.floor(room / SHORT)
    stretch = room - spare
    cell = F.floor(F.col("start") / stretch)
    alone = (cell < F.floor((F.col("end") - 1) / stretch)) & (F.col("tokens") > spare)
    dealt = (rows.withColumn("own", 2 * cell + alone.cast("int"))
             .withColumn("opens", F.coalesce(F.lag("own").over(conversation.orderBy("n")) != F.col("own"), F.lit(True))))
    opened = F.when(F.col("opens"), F.col("own"))
    soon = F.collect_list(opened).over(conversation.orderBy("start").rangeBetween(1, history))
    everywhere = F.sequence("own", F.max("own").over(conversation))  # numbers without new turns drop out below
    placed = (dealt.withColumn("windows", F.when(F.col("is_system"), everywhere).otherwise(
        F.concat(F.array("own"), soon)))
        .withColumn("window", F.explode("windows"))
        .withColumn("head", F.concat(F.lit(START), F.url_encode("role"), F.lit("\n")))
        .withColumn("body", escape(F.col("text")))
        .withColumn("piece", F.concat("head", "body", F.lit(f"{END}\n"))))
    window = Window.partitionBy("conv_id", "window").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    at = F.coalesce(F.sum(F.length("piece")).over(window), F.lit(0)) + F.length("head")
    is_new = F.col("own") == F.col("window")
    learned = F.when(is_new & (F.col("role") == "assistant"),
                     F.struct(at.cast("int").alias("start"), F.length("body").alias("length")))
    ordered = F.sort_array(F.collect_list(F.struct("n", "piece")))
    return (placed.select("conv_id", "window", "n", "piece", is_new.alias("new"), learned.alias("learned"))
            .groupBy("conv_id", "window").agg(
                F.array_join(ordered["piece"], "").alias("text"),
                F.sort_array(F.collect_list("learned")).alias("loss"),
                F.count(F.when(~F.col("new"), 1)).alias("n_repeated"), F.count_if("new").alias("n_new"))
            .where("n_new > 0").drop("n_new"))


def read_chats(windows: DataFrame) -> DataFrame:
    """Read windows back: ``conv_id, window, turns, learned, n_chars``.

    ``turns`` are the new turns (role, text) and ``learned`` the texts under the loss
    spans, both unescaped and in order; ``n_chars`` is the length of the window's text.
    """
    pieces = F.split("text", r"<\|im_start\|>")
    new = F.slice(pieces, F.col("n_repeated").cast("int") + 2, F.size(pieces))
    turns = F.transform(new, lambda p: F.struct(
        F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.regexp_extract(p, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text")))
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    return windows.select("conv_id", "window", turns.alias("turns"), learned.alias("learned"),
                          F.length("text").cast("long").alias("n_chars"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """One row per conversation, read back from its windows: numbers of turns and characters
    and SHA-256 digests of all turns and of all text to learn from."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = read_chats(windows).select("conv_id", "n_chars", F.size("turns").alias("n"), F.struct(
        "window", turns.alias("turns"), F.array_join("learned", "").alias("learned")).alias("part"))
    whole = parts.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("n_chars").alias("formatted_chars"),
                                         F.sort_array(F.collect_list("part")).alias("parts"))
    learned = F.array_join(F.col("parts")["learned"], "")
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join(F.col("parts")["turns"], ""), 256).alias("turns_sha256"),
                        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                        "formatted_chars")
