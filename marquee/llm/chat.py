"""Chat logs to training texts: collapse of cumulative snapshots, then rendering.

Services often log a conversation again after every reply, so that most logged ones are the
beginning of a longer one. A rolling hash over the turns gives every beginning of every conversation a
key; a conversation whose whole key is a beginning elsewhere goes, by an anti-join on keys.
What is left is rendered with role marks. All of it is native SQL. Long conversations are hashed
in parts of ``PART_TURNS`` turns, and can be rendered in parts too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import stored

PART_TURNS = 256
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _turn_hash(seed: int) -> Column:
    """A hash of a turn and its place; the xor of such hashes stands for a set of turns."""
    return F.xxhash64(F.lit(seed), F.isnull("turn"), "turn", F.isnull("role"), "role", F.isnull("text"), "text")


def _part(turns: int = PART_TURNS) -> Column:
    return F.floor(F.coalesce("turn", F.lit(0)) / turns).cast("long").alias("part")


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that are not the beginning of a longer one.

    Beginnings have the same turn numbers, roles and texts. Of equal conversations the smallest id
    stays. Rows without an id are left out; repeated rows count once; null turns come first.
    """
    turns = stored(conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", _part(), _turn_hash(1).alias("h1"), _turn_hash(2).alias("h2")).distinct())
    parts = turns.groupBy("conv_id", "part").agg(F.bit_xor("h1").alias("p1"), F.bit_xor("h2").alias("p2"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("conv_id", "part", F.coalesce(F.bit_xor("p1").over(earlier), F.lit(0)).alias("b1"),
                         F.coalesce(F.bit_xor("p2").over(earlier), F.lit(0)).alias("b2"))
    until = Window.partitionBy("conv_id", "part").orderBy("turn")
    rolling = turns.join(parts, ["conv_id", "part"]).select(
        "conv_id", "turn", F.bit_xor("h1").over(until).bitwiseXOR(F.col("b1")).alias("k1"),
        F.bit_xor("h2").over(until).bitwiseXOR(F.col("b2")).alias("k2"))
    last = turns.groupBy("conv_id").agg(F.max("turn").alias("last"), F.bit_xor("h1").alias("k1"), F.bit_xor("h2").alias("k2"))
    # Whole conversations are no beginning of themselves.
    beginnings = (rolling.join(last.select("conv_id", "last"), "conv_id")
                  .where("turn < last OR (turn IS NULL AND last IS NOT NULL)").select("k1", "k2").distinct())
    return (last.groupBy("k1", "k2").agg(F.min("conv_id").alias("conv_id"))
            .join(beginnings, ["k1", "k2"], "left_anti").select("conv_id"))


def render_chats(conversations: DataFrame, part_turns: int | None = None) -> DataFrame:
    """Maximal conversations as text: ``conv_id``, ``part``, ``n_turns`` and ``text``.

    Each turn is ``<|im_start|>role``, its text and ``<|im_end|>`` on lines of their own, in turn order. A conversation
    is one row, part 0; with ``part_turns`` it is one row per so many turn numbers, whose texts follow each other. Null roles and
    texts are empty. Marks that occur inside a role or text are broken up with a space, so that no text can fake a turn.
    """
    kept = conversations.join(maximal_conversations(conversations), "conv_id", "left_semi")
    clean = lambda c: F.regexp_replace(F.coalesce(c, F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1|>")
    turns = F.array_sort(F.collect_set(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), F.struct("role", "text").alias("said"))))
    lines = F.transform("turns", lambda t: F.concat(
        F.lit(TURN_START), clean(t["said"]["role"]), F.lit("\n"), clean(t["said"]["text"]), F.lit(TURN_END + "\n")))
    return (kept.groupBy("conv_id", _part(part_turns) if part_turns else F.lit(0).cast("long").alias("part")).agg(turns.alias("turns"))
            .select("conv_id", "part", F.size("turns").alias("n_turns"), F.array_join(lines, "").alias("text")))
