"""Chat logs to training text: snapshots that a longer log continues are dropped, the rest are rendered.

A chat service logs a conversation again after every turn, so most logged
conversations are the beginning of another.  A rolling hash of the turns so
far identifies each beginning, and an anti-join removes the conversations
whose whole content is the beginning of a longer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def maximal_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                          role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conversation id, n_turns, n_logged): the conversations that no longer one begins with.

    Of conversations with the same turns, the smallest id stands for all;
    ``n_logged`` says how many there are.  Only hashes are moved.
    """
    content = lambda seed: F.xxhash64(F.lit(seed), F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit("")))
    rows = (turns.where(F.col(conv_col).isNotNull())
            .select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                    content(1).alias("h1"), content(2).alias("h2")).distinct())
    order = Window.partitionBy("conv").orderBy("turn", "h1", "h2")
    rows = rows.withColumn("at", F.row_number().over(order)).withColumn("last", F.lead("at").over(order).isNull())
    rolling = lambda seed: F.bit_xor(F.xxhash64(F.lit(seed), "at", "h1", "h2")).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.select("conv", "at", "last", rolling(1).alias("p1"), rolling(2).alias("p2"))
    whole = (rows.where("last").groupBy("p1", "p2", F.col("at").alias("n_turns"))
             .agg(F.min("conv").alias(conv_col), F.count(F.lit(1)).alias("n_logged")))
    beginnings = rows.where("not last").select("p1", "p2").distinct()
    return whole.join(beginnings, ["p1", "p2"], "left_anti").select(conv_col, "n_turns", "n_logged")


def render_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per maximal conversation: its id, ``n_turns``, ``n_logged`` and ``chat``.

    A turn becomes ``<|im_start|>role``, a new line, its text and
    ``<|im_end|>``.  Marks inside a text are broken up so that they cannot
    end a turn.  Turns stand in order of their number, a null one first;
    repeated rows count once, and different rows of the same number all
    stay.  A null role reads "unknown", a null text is empty, and rows
    without a conversation id are left out.  An empty table gives an empty
    result; further columns are ignored.
    """
    wanted = maximal_conversations(turns, conv_col, turn_col, role_col, text_col)
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    # The hashes order turns of the same number as above.
    turn = F.struct(F.col(turn_col).alias("turn"), F.xxhash64(F.lit(1), role, text), F.xxhash64(F.lit(2), role, text),
                    F.when(role == "", "unknown").otherwise(role).alias("role"),
                    F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "< |$1| >").alias("text"))
    said = turns.select(F.col(conv_col).alias("_conv"), turn.alias("_turn"))
    shown = lambda t: F.concat(F.lit("<|im_start|>"), t["role"], F.lit("\n"), t["text"], F.lit("<|im_end|>\n"))
    chats = (said.join(wanted.select(F.col(conv_col).alias("_conv")), "_conv", "left_semi")
             .groupBy("_conv").agg(F.array_join(F.transform(F.sort_array(F.collect_set("_turn")), shown), "").alias("chat")))
    return wanted.join(chats, F.col(conv_col) == F.col("_conv")).drop("_conv")
