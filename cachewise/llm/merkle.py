"""A Merkle manifest of a table: one digest for all rows, and for each row a proof that it is in it.

Each group of rows (a language, say) is a binary tree over its rows' digests in the order of their
keys, and the groups' tops are the leaves of one more tree. A row's place in its tree isn't found by
sorting but by rank in a bitmap of the keys: 64 keys share a word, only words with any key are kept,
and a directory holds the number of keys before each word. Trees are then cut into tiles of
4,096 places; a tile is reduced as an array of slots, and its top is a slot of the next tile up.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cachewise.llm.places import numbered
from cachewise.operators.materialize import materialize
from cachewise.shipping import ensure_importable

#: Levels of a tree that one task reduces at once, and bits of a word number that a directory level covers.
TILE_LEVELS = DIRECTORY_BITS = 12
LEAST = -(1 << 63)
STEP = pa.struct([("digest", pa.string()), ("first", pa.bool_())])


def row_digest(*fields: Column) -> Column:
    """SHA-256 in hex of the fields, each with its length in UTF-8 in front, ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""

    def up(below: Column, step: Column) -> Column:
        other = step["digest"]
        both = F.when(other.isNull(), below).when(step["first"], F.concat(other, below)).otherwise(F.concat(below, other))
        return F.sha2(both, 256)

    return F.aggregate(proof, leaf, up)


def _before(words: DataFrame, low: int, high: int) -> DataFrame:
    """Adds ``before``, the keys in earlier words of the tree. Sums run within parents of 4,096 words,
    whose own numbers are summed in the same way, as often as the range of words asks for."""
    few = high - low < 1 << DIRECTORY_BITS
    up = F.lit(0) if few else F.shiftright("word", DIRECTORY_BITS)
    order = Window.partitionBy("tree", up).orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    inside = words.withColumn("before", F.coalesce(F.sum("n").over(order), F.lit(0)))
    if few:
        return inside
    parents = words.groupBy("tree", up.alias("word")).agg(F.sum("n").alias("n"))
    parents = _before(parents, low >> DIRECTORY_BITS, high >> DIRECTORY_BITS)
    parents = parents.select("tree", F.col("word").alias("parent"), F.col("before").alias("all_before"))
    return (
        inside.withColumn("parent", up).join(parents, ["tree", "parent"])
        .withColumn("before", F.col("before") + F.col("all_before")).drop("parent", "all_before")
    )


def leaf_places(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored leaves ``(tree, key, leaf, ...)`` with their ``place`` in their tree, and ``(tree, n)``."""
    word, bit = F.shiftright("key", 6), F.col("key").bitwiseAND(63).cast("int")
    one, upper = (F.call_function("shiftleft", F.lit(x).cast("long"), bit) for x in (1, -1))
    words = materialize(
        leaves.groupBy("tree", word.alias("word")).agg(F.bit_or(one).alias("bits"), F.count(F.lit(1)).alias("rows"))
        .withColumn("n", F.bit_count("bits").cast("long"))
    )
    low, high, repeated = words.agg(F.min("word"), F.max("word"), F.max(F.col("rows") > F.col("n"))).first()
    sizes = words.groupBy("tree").agg(F.sum("rows").alias("n"))
    if repeated:  # a bitmap can't tell rows with the same key apart
        placed = numbered(leaves, F.col("tree"), F.col("key"), F.col("leaf"))
        first = placed.groupBy("tree").agg(F.min("place").alias("first"))
        return placed.join(first, "tree").withColumn("place", F.col("place") - F.col("first")).drop("first"), sizes
    directory = materialize(_before(words, low or 0, high or 0).select("tree", "word", "bits", "before"))
    lower = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(upper)))
    placed = leaves.withColumn("word", word).join(directory, ["tree", "word"])
    return placed.withColumn("place", F.col("before") + lower).drop("word", "bits", "before"), sizes


def _levels(digests: list[str], height: int) -> list[list[str]]:
    """The digests of a tile, level by level up to its top."""
    levels = [digests]
    for _ in range(height):
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def _slots(tile: pa.Table) -> tuple[pa.Table, list[list[str]]]:
    """The tile's nodes in the order of their places, and its levels."""
    places = tile["place"].to_numpy()
    order = np.empty(len(places), np.int64)
    order[places - places.min()] = np.arange(len(places))
    tile = tile.take(pa.array(order))
    return tile, _levels(tile["digest"].to_pylist(), min(tile["height"][0].as_py(), TILE_LEVELS))


def _top(tile: pa.Table) -> pa.Table:
    first = tile.slice(0, 1).select(["tree", "tile", "height"]).to_pylist()[0]
    top = {"tree": first["tree"], "place": first["tile"], "height": max(first["height"] - TILE_LEVELS, 0), "digest": _slots(tile)[1][-1][0]}
    return pa.Table.from_pylist([top], pa.schema([("tree", pa.int64()), ("place", pa.int64()), ("height", pa.int32()), ("digest", pa.string())]))


def _prove(names: list[str]):
    """Proofs of a tile's nodes: the siblings inside the tile, then the proof of its top."""

    def run(tile: pa.Table, above: pa.Table) -> pa.Table:
        tile, levels = _slots(tile)
        rest = above["proof"].combine_chunks().flatten() if len(above) else pa.array([], STEP)
        at, first = np.arange(len(tile)), []
        siblings, known = [], 0
        for level in levels[:-1]:
            siblings.append(np.where((at ^ 1) < len(level), known + (at ^ 1), -1))
            first.append((at & 1).astype(bool))
            known += len(level)
            at >>= 1
        steps = len(levels) - 1 + len(rest)
        siblings += [np.full(len(tile), known + i) for i in range(len(rest))]
        taken = np.array(siblings, np.int64).reshape(steps, len(tile)).T.ravel()
        digests = pa.array([d for level in levels[:-1] for d in level] + rest.field("digest").to_pylist(), pa.string())
        sides = [*first, *(np.full(len(tile), f) for f in rest.field("first").to_pylist())]
        sides = np.array(sides, bool).reshape(steps, len(tile)).T.ravel()
        values = pa.StructArray.from_arrays(
            [digests.take(pa.array(taken, mask=taken < 0)), pa.array(sides)], fields=[STEP.field(0), STEP.field(1)]
        )
        proof = pa.ListArray.from_arrays(pa.array(np.arange(len(tile) + 1) * steps, pa.int32()), values)
        return tile.select(names).append_column("proof", proof)

    return run


def tree_proofs(nodes: DataFrame, sizes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes with proof, tops)`` of all trees.

    ``nodes`` ``(tree, place, digest, ...)`` must be stored and ``sizes`` has ``(tree, n)``. Two
    neighbours become the digest of their digests, one after the other, and a last one without a
    neighbour the digest of its own, until one is left. ``tops`` has ``(tree, digest)``."""
    height = F.ceil(F.log2("n")).cast("int")
    tallest = sizes.agg(F.max(height)).first()[0] or 0
    tile = F.shiftright("place", TILE_LEVELS)
    level = nodes.join(materialize(sizes.select("tree", height.alias("height"))), "tree").withColumn("tile", tile)
    rounds = [level]
    for _ in range(max(1, -(-tallest // TILE_LEVELS))):
        schema = "tree long, place long, height int, digest string"
        tops = materialize(rounds[-1].groupBy("tree", "tile").applyInArrow(_top, schema))
        rounds.append(tops.withColumn("tile", tile))
    above = tops.select("tree", F.col("place").alias("tile"), F.array().cast("array<struct<digest:string,first:boolean>>").alias("proof"))
    for level in reversed(rounds[:-1]):
        names = [c for c in level.columns if c not in ("height", "tile")]
        fields = ", ".join(f"`{c}` {level.schema[c].dataType.simpleString()}" for c in names)
        proven = level.groupBy("tree", "tile").cogroup(above.groupBy("tree", "tile")).applyInArrow(
            _prove(names), f"{fields}, proof array<struct<digest:string,first:boolean>>"
        )
        if level is not rounds[0]:
            above = materialize(proven.select("tree", F.col("place").alias("tile"), "proof"))
    return proven, tops.select("tree", "digest")


def manifest(rows: DataFrame, *, group: str, key: str, leaf: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``, the siblings from the row's leaf up to the root.

    ``rows`` must be stored, as each pass reads them. ``key`` is a long by which the rows of a group
    are ordered, null first; rows with the same key follow in the order of their leaves. Groups are
    ordered by name in bytes, null first. No rows give no rows. A step of a proof has a null digest
    where the node has no neighbour, and ``first`` is whether the sibling stands before it."""
    ensure_importable(rows.sparkSession)
    groups = numbered(rows.select(F.col(group).alias("_group")).distinct(), F.col("_group").asc_nulls_first())
    groups = groups.withColumnRenamed("place", "tree")
    # The row travels as one value, so that its columns can have any names.
    packed = rows.select(
        F.struct("*").alias("row"), F.coalesce(F.col(key), F.lit(LEAST)).alias("key"), F.col(leaf).alias("leaf"), F.col(group).alias("of")
    )
    leaves = packed.join(groups, F.col("of").eqNullSafe(F.col("_group"))).drop("_group", "of")
    placed, sizes = leaf_places(leaves)
    nodes = materialize(placed.select("tree", "place", F.col("leaf").alias("digest"), "row"))
    proven, subroots = tree_proofs(nodes, materialize(sizes))
    subroots = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "digest")
    above, root = tree_proofs(subroots, subroots.groupBy("tree").agg(F.count(F.lit(1)).alias("n")))
    upper = above.select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("rest"))
    upper = materialize(upper.crossJoin(root.select(F.col("digest").alias("root"))))
    return proven.join(upper, "tree").select("row.*", "subroot", "root", F.concat("proof", "rest").alias("proof"))
