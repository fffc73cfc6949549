"""Chat texts from logged conversations, each conversation once in its fullest form.

A chat service often logs the whole conversation after every turn. Such a snapshot is the
beginning of a longer conversation. Rolling hashes over the turns name every beginning, and
an anti-join drops the conversations whose last hash is another one's beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEMPLATE = "<|{role}|>\n{text}\n"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, turns, prefixes): the ordered turns, and the hash of the conversation up to each.

    A hash is the SHA-256 of the hash before it and of the turn's role and text, so equal
    hashes mean equal beginnings.
    """
    turn = F.struct("turn", "role", "text", F.sha2(F.concat_ws("\u0000", F.coalesce("role", F.lit("\u0001")), F.coalesce("text", F.lit("\u0001"))), 256).alias("digest"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    rolling = """aggregate(turns, array(''), (found, t) ->
        concat(found, array(sha2(concat(element_at(found, -1), t.digest), 256))), found -> slice(found, 2, size(found)))"""
    return ordered.withColumn("prefixes", F.expr(rolling))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, turns, last): the conversations that no other continues; of equal ones the smallest id."""
    known = turn_prefixes(turns).withColumn("last", F.element_at("prefixes", -1))
    unique = known.groupBy("last").agg(F.min("conv_id").alias("conv_id"))
    begun = known.select(F.explode(F.slice("prefixes", 1, F.size("prefixes") - 1)).alias("last")).distinct()
    chosen = unique.join(begun, "last", "left_anti")
    return known.select("conv_id", "turns").join(chosen, "conv_id")


def format_chats(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Return one row per maximal conversation: conv_id, n_turns, chat.

    ``turns`` has the columns conv_id, turn, role and text; others are ignored. Every turn is
    rendered with ``template``. Turns are ordered by number; null numbers come first, and
    turns of one number follow each other by role and text. A null role is written as
    "unknown", a null text as nothing. Rows that repeat are turns of their own. Rows without a
    conv_id belong to no conversation and are left out.
    """
    before, after = template.split("{role}")
    between, end = after.split("{text}")
    turn = lambda t: F.concat(
        F.lit(before), F.coalesce(t["role"], F.lit("unknown")), F.lit(between), F.coalesce(t["text"], F.lit("")), F.lit(end)
    )
    chosen = maximal_conversations(turns.where("conv_id is not null"))
    return chosen.select("conv_id", F.size("turns").alias("n_turns"), F.array_join(F.transform("turns", turn), "").alias("chat"))
