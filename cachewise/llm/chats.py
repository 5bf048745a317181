"""Drop logged conversations that are the beginning of a longer one, and render the rest.

Chat services often log a conversation anew after every turn. A rolling hash of each
conversation's turns identifies all its beginnings; a conversation whose full hash is the
hash of a proper beginning elsewhere is a snapshot and goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cachewise.operators.materialize import materialize


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, place, length, h1, h2)``: after each turn, two rolling hashes of the turns so far."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "own")
    slim = turns.select("conv_id", "turn", "role", F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("own"),
                        F.md5(F.coalesce("text", F.lit(""))).alias("digest")).distinct()
    placed = slim.withColumn("place", F.row_number().over(order))
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.select(
        "conv_id", "place", F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("length"),
        F.bit_xor(F.xxhash64("place", "own")).over(so_far).alias("h1"),
        F.bit_xor(F.xxhash64("digest", "own", "place")).over(so_far).alias("h2"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, length)`` of the conversations that no other continues; of equal ones, the
    smallest id. Exactly repeated turn rows count once; turns of one number are ordered by role and
    text; null roles and texts count as empty."""
    prefixes = materialize(turn_prefixes(turns))
    full = prefixes.filter("place = length").groupBy("h1", "h2", "length").agg(F.min("conv_id").alias("conv_id"))
    continued = prefixes.filter("place < length").select("h1", "h2", F.col("place").cast("long").alias("length")).distinct()
    return full.join(continued, ["h1", "h2", "length"], "left_anti").select("conv_id", "length")


def render_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, text)``: each conversation as one training text, a header line with the
    role before every turn."""
    line = F.struct("turn", "role", F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("own"), "text")
    said = F.array_sort(F.collect_set(line))
    text = F.array_join(F.transform("said", lambda t: F.concat(
        F.lit("<|"), F.coalesce(t["role"], F.lit("")), F.lit("|>\n"), F.coalesce(t["text"], F.lit("")), F.lit("\n"))), "")
    return turns.groupBy("conv_id").agg(said.alias("said")).select("conv_id", F.size("said").alias("n_turns"), text.alias("text"))


def collapsed_chats(turns: DataFrame) -> DataFrame:
    """Render only the conversations that are not a beginning or a copy of another."""
    kept = maximal_conversations(turns).select("conv_id")
    return render_conversations(turns.select("conv_id", "turn", "role", "text").join(kept, "conv_id", "left_semi"))

