"""Renders logged conversations, keeping only the longest snapshot of each.

Chat logs often store a conversation anew after every turn. A rolling hash over the turns gives
each beginning of each conversation a 128-bit name; a conversation whose full name is the name
of a longer one's beginning is a snapshot and is dropped before any text is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiopanel.llm.scratch import stored


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """One row per beginning of each conversation: conv_id, its number of turns `k`, the whole
    conversation's `n`, and the 128-bit name `a`, `b` of the roles and texts so far."""
    content = [F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    marked = turns.where("conv_id is not null").select("conv_id", "turn", F.xxhash64(*content).alias("a"), F.xxhash64(F.lit(1), *content).alias("b")).distinct()
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("turn", "a", "b")
    placed = marked.select("*", F.row_number().over(order).alias("k"))
    return placed.select("conv_id", "k", F.count("*").over(whole).alias("n"),
                         F.bit_xor(F.xxhash64("k", "a", "b")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("a"),
                         F.bit_xor(F.xxhash64("b", "k", "a")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("b"))


def rendered_conversations(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation of `turns` (conv_id, turn, role, text): conv_id, n_turns,
    copies (equal conversations, itself included; the smallest conv_id stays) and the rendered text.

    A turn is written as `<|role|>`, a line feed, its text and a line feed. Null roles and texts are
    rendered empty, repeated rows count once, turns without conv_id belong to no conversation."""
    name = ["k", "a", "b"]
    prefixes = stored(turn_prefixes(turns))
    whole = prefixes.where("k = n").groupBy(*name).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    shorter = prefixes.where("k < n").select(*name).distinct()
    kept = whole.join(shorter, name, "left_anti").select("conv_id", F.col("k").cast("long").alias("n_turns"), "copies")
    spoken = F.concat(F.lit("<|"), F.coalesce("role", F.lit("")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("\n"))
    said = (turns.join(kept.select("conv_id"), "conv_id", "left_semi").select("conv_id", "turn", "role", "text").distinct()
            .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", spoken.alias("spoken")))).alias("all")))
    return kept.join(said, "conv_id").select("conv_id", "n_turns", "copies", F.array_join("all.spoken", "").alias("text"))
