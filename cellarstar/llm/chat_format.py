"""Formats conversations as training windows of a bounded number of tokens.

Prefix sums of the turns' token counts cut a conversation into spans of whole
turns. Every window holds one span, after the conversation's system turn and as
many of the turns before the span as fit the history budget. Each turn is new in
exactly one window; what a window repeats is context. The loss mask covers the
texts of new assistant turns only, so that every target counts once.

A turn larger than half the budget has a window of its own, which is the only
kind that can exceed the budget; the system turn comes on top. Tokens are counted as words, numbers and signs
plus a fixed number for the marks around a turn. Scripts written without blanks count by the letter, and long
runs of letters or digits by the piece.

Turns read ``<|im_start|>role``, a line end, the text, ``<|im_end|>`` and a line
end. A backslash escapes control strings inside roles and texts, and itself, so
that ``parse`` returns them as they were.

A null text or role counts as empty. Turns with the same number, or none, are
ordered by role and text. Rows without conv_id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
BUDGET = 1024
HISTORY = 256
MARK_TOKENS = 4
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"
TOKEN = rf"[{UNSPACED}]|[\p{{L}}&&[^{UNSPACED}]]{{1,16}}|\p{{N}}{{1,16}}|[^\s\p{{L}}\p{{N}}]"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Undo ``escape``; a doubled backslash is told from an escape by splitting at it."""
    plain = F.transform(F.split(text, r"\\\\", -1),
                        lambda x: F.replace(F.replace(x, F.lit("\\|"), F.lit("|")), F.lit("\\n"), F.lit("\n")))
    return F.array_join(plain, "\\")


def format_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per window: conv_id, window, text, n_tokens, n_context and loss.

    ``n_context`` counts the repeated turns at the start; ``loss`` lists start (from 0)
    and length of the masked-in code points of ``text``.
    """
    clean = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *clean)
    of_conversation = Window.partitionBy("conv_id")
    order = of_conversation.orderBy("turn", "role", "text")
    half = (budget - history) // 2
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\n")), F.lit("\n"))
    turns = (turns.withColumn("tokens", F.regexp_count("text", F.lit(TOKEN)).cast("long") + MARK_TOKENS)
             .withColumn("place", F.row_number().over(order))
             .withColumn("end", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("begin", F.col("end") - F.col("tokens"))
             .withColumn("is_system", (F.col("place") == 1) & (F.col("role") == "system"))
             .withColumn("piece", F.struct(F.col("tokens"), head.alias("head"), escape(F.col("text")).alias("body"),
                                           (F.col("role") == "assistant").alias("target"))))
    # A span ends where the prefix sum enters the next half budget, and around large turns.
    by_place = of_conversation.orderBy("place")
    large, bucket = F.col("tokens") > half, F.floor(F.col("begin") / half)
    first = F.coalesce(large | F.lag(large).over(by_place) | (bucket != F.lag(bucket).over(by_place)), F.lit(True))
    recent = of_conversation.orderBy("begin").rangeBetween(-history, -1)
    turns = (turns.withColumn("first", first).withColumn("window", F.sum(first.cast("int")).over(by_place))
             .withColumn("before", F.collect_list(F.when(~F.col("is_system"), F.col("piece"))).over(recent))
             .withColumn("system", F.first(F.when(F.col("is_system"), F.col("piece"))).over(by_place.rowsBetween(Window.unboundedPreceding, 0))))
    windows = turns.groupBy("conv_id", "window").agg(
        F.max(F.when(F.col("first"), F.struct("place", "before", "system"))).alias("context"),
        F.array_sort(F.collect_list(F.struct("place", "piece"))).alias("new"))
    repeated = F.concat(F.when((F.col("context.place") > 1) & F.col("context.system").isNotNull(), F.array("context.system"))
                        .otherwise(F.slice("context.before", 1, 0)), F.col("context.before"))
    windows = windows.select("conv_id", "window", F.col("new.piece").alias("new"), repeated.alias("repeated"))
    size = F.length(F.lit(END)) + 1

    def add(state, piece):
        start = state["at"] + F.length(piece["head"])
        span = F.struct(start.cast("long").alias("start"), F.length(piece["body"]).cast("long").alias("length"))
        return F.struct((start + F.length(piece["body"]) + size).cast("long").alias("at"),
                        F.when(piece["target"], F.concat(state["loss"], F.array(span))).otherwise(state["loss"]).alias("loss"))

    def written(pieces):
        return F.array_join(F.transform(pieces, lambda p: F.concat(p["head"], p["body"], F.lit(END + "\n"))), "")

    start = F.struct(F.length(written(F.col("repeated"))).cast("long").alias("at"),
                     F.expr("CAST(array() AS array<struct<start:bigint,length:bigint>>)").alias("loss"))
    return windows.select(
        "conv_id", "window", written(F.concat("repeated", "new")).alias("text"),
        F.aggregate(F.concat("repeated", "new"), F.lit(0).cast("long"), lambda n, p: n + p["tokens"]).alias("n_tokens"),
        F.size("repeated").alias("n_context"), F.aggregate("new", start, add)["loss"].alias("loss"))


def parse(text: Column) -> Column:
    """Role and text of every turn of a formatted window, as they were before formatting."""
    marked = F.filter(F.split(text, r"<\|im_start\|>", -1), lambda t: t != "")

    def turn(t):
        role = F.substring_index(t, "\n", 1)
        body = F.substring(t, F.length(role) + 2, F.length(t) - F.length(role) - len(END) - 2)
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(marked, turn)


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation what its windows say: numbers and digests of turns and targets."""
    turns = F.expr("slice(turns, n_context + 1, size(turns))")
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    targets = F.array_join(F.transform("loss", lambda s: unescape(F.substring(F.col("text"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    rows = windows.withColumn("turns", parse(F.col("text"))).select(
        "conv_id", F.struct("window", F.size(turns).alias("n"), said.alias("said"), targets.alias("targets")).alias("part"),
        F.length("text").alias("n_chars"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("n_chars").alias("formatted_chars"))
    loss = F.array_join("parts.targets", "")
    return whole.select(
        "conv_id", F.aggregate("parts.n", F.lit(0).cast("long"), lambda a, b: a + b).alias("n_turns"),
        F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
