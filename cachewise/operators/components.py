"""Connected components of a graph given as an edge table.

Alternates two local steps until the edges stop changing. In the *large-star* step every
node points its larger neighbours to its smallest neighbour; in the *small-star* step it
points its smaller neighbours there. Each step is an aggregate and a join, the number of
steps grows with the logarithm of the longest chain, and no task ever holds a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cachewise.operators.materialize import materialize, release


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("least"))
    root = F.least("u", "least")
    return both.join(smallest, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), root.alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("least"))
    moved = edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.filter(F.col("u") != F.col("v")).unionByName(smallest.select("u", F.col("least").alias("v")))


def _store(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The stored edges with their number and checksum, taken while they are written."""
    seen = Observation()
    checksum = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    stored = materialize(edges.distinct().observe(seen, F.count(F.lit(1)).alias("n"), checksum.alias("checksum")))
    return stored, (seen.get["n"], seen.get["checksum"])


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, component)`` for every node of ``edges`` that is not itself the smallest of its
    component; ``component`` is that smallest node. Self-loops and repeated edges are ignored;
    an empty edge table gives an empty result."""
    current, mark = _store(
        edges.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    )
    while mark[0]:
        before, previous = mark, current
        current, mark = _store(_small_star(_large_star(previous).distinct()))
        release(previous)
        if mark == before:
            break
    return current.select(F.col("u").alias("id"), F.col("v").alias("component"))
