"""Connect items whose sets are similar, given groups of candidates.

Comparing all pairs in a group would grow with the square of its size. Here every member is
first compared with one of its group only, the hub, which joins nearly all similar items.
Groups that still hold several components form families. In each family the members outside
its largest component are compared with all others, block against block, as products of
matrices of zeros and ones. The result is the same as from all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cachewise.llm.batches import memory_returned
from cachewise.operators.components import connected_components
from cachewise.operators.materialize import materialize, release

#: A block holds about as many sets, and elements of sets, at most.
BLOCK_SETS, BLOCK_ELEMENTS = 1000, 2_000_000


def similar_sizes(a: Column, b: Column, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _sharing(percent: int):
    def shared(a: np.ndarray, b: np.ndarray) -> int:
        both = np.concatenate([a, b])
        both.sort()
        return np.count_nonzero(both[1:] == both[:-1])

    @memory_returned
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(batch.column(name).values.to_numpy(), batch.column(name).offsets.to_numpy()) for name in ("sa", "sb")]
            similar = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                a, b = (values[ends[i] : ends[i + 1]] for values, ends in sets)
                n = shared(a, b)
                similar[i] = n * 100 >= (len(a) + len(b) - n) * percent
            yield batch.select(["a", "b"]).filter(pa.array(similar))

    return run


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets have a Jaccard similarity of at least ``percent``."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(_sharing(percent), "a long, b long")


def candidate_groups(members: DataFrame) -> DataFrame:
    """Members ``(key, id, ...)`` of groups with at least two different ids, with the group's hub."""
    group = Window.partitionBy("key")
    return (
        members.withColumn("hub", F.min("id").over(group))
        .withColumn("other", F.max("id").over(group))
        .filter(F.col("hub") != F.col("other"))
        .drop("other").distinct()
    )


def _open(members: DataFrame) -> DataFrame:
    """Members ``(key, id, n, component)`` of groups with more than one component."""
    group = Window.partitionBy("key")
    return (
        members.withColumn("least", F.min("component").over(group)).withColumn("most", F.max("component").over(group))
        .filter(F.col("least") != F.col("most")).withColumn("head", F.min("id").over(group))
        .select("key", "id", "head", "n", "component")
    )


def shared_counts(left: list[np.ndarray], right: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many elements each set on the left shares with each on the right."""
    values, codes, counts = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    rank = np.cumsum(counts > 1) - 1  # elements of one set only are shared by none
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in [*left, *right]])
    common = counts[codes] > 1
    at, owner = rank[codes[common]], owner[common]
    order = np.argsort(at, kind="stable")
    at, owner = at[order], owner[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int((counts > 1).sum()), columns):
        part = slice(*np.searchsorted(at, [first, first + columns]))
        ones = np.zeros((len(left) + len(right), columns), np.float32)
        ones[owner[part], at[part] - first] = 1
        total += ones[: len(left)] @ ones[len(left) :].T
    return total.astype(np.int64)


def _links_between(percent: int):
    def run(cell: pa.Table) -> pa.Table:
        outer = np.array(cell["outer"].to_pylist(), bool)
        ids, component = cell["id"].to_numpy(), cell["component"].to_numpy()
        sets = [v.values.to_numpy() for v in cell["shingles"]]
        left, right = np.flatnonzero(outer), np.flatnonzero(~outer)
        a = b = np.zeros(0, np.int64)
        if len(left) and len(right):
            sizes = np.array([len(x) for x in sets])
            shared = shared_counts([sets[i] for i in left], [sets[i] for i in right])
            union = sizes[left][:, None] + sizes[right][None, :] - shared
            x, y = np.nonzero((shared * 100 >= union * percent) & (component[left][:, None] != component[right][None, :]))
            a, b = left[x], right[y]
            # One link between two components is as good as many.
            _, one = np.unique(np.stack([component[a], component[b]], axis=1), axis=0, return_index=True)
            a, b = a[one], b[one]
        return pa.table({"a": ids[a], "b": ids[b]})

    return run


def _links_in_families(open_groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between different components of groups that overlap."""
    edges = open_groups.select(F.col("id").alias("a"), F.col("head").alias("b")).distinct()
    family = connected_components(edges)
    members = (
        open_groups.select("id", "n", "component").distinct().join(family.withColumnRenamed("component", "family"), "id", "left")
        .withColumn("family", F.coalesce("family", "id"))
    )
    sizes = members.groupBy("family", "component").agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("elements"))
    largest = sizes.groupBy("family").agg(
        F.max_by("component", F.struct("members", "component")).alias("largest"),
        F.sum("members").alias("all_members"), F.sum("elements").alias("all_elements"),
    )
    blocks = F.greatest(F.ceil(F.col("all_members") / BLOCK_SETS), F.ceil(F.col("all_elements") / BLOCK_ELEMENTS))
    placed = (
        members.join(largest.withColumn("blocks", blocks), "family")
        .withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("others", F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    )
    inner = placed.select("family", F.explode("others").alias("row"), F.col("own").alias("col"), "id", "component", F.lit(False).alias("outer"))
    outer = placed.filter(F.col("component") != F.col("largest")).select(
        "family", F.col("own").alias("row"), F.explode("others").alias("col"), "id", "component", F.lit(True).alias("outer")
    )
    return inner.unionByName(outer).join(sets, "id").groupBy("family", "row", "col").applyInArrow(
        _links_between(percent), "a long, b long"
    )


def similar_components(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(id, component)`` of every item that is linked to a smaller one, directly or by a chain.

    ``groups`` comes from :func:`candidate_groups`, with ``n`` the size of the member's set, and must
    be stored, as must ``sets`` ``(id, shingles)``, which has each id once. Two items are linked when they share a group and
    their sets are similar."""
    sized = groups.join(groups.select(F.col("key"), F.col("id").alias("hub"), F.col("n").alias("hub_n")), ["key", "hub"])
    stars = (
        sized.filter((F.col("id") != F.col("hub")) & similar_sizes(F.col("n"), F.col("hub_n"), percent))
        .select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    )
    links = materialize(_similar(stars, sets, percent))
    joined = connected_components(links)
    release(links)
    open_groups = materialize(_open(
        groups.filter(F.col("id") != F.col("hub")).join(joined, "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    ))
    known = joined.select(F.col("id").alias("a"), F.col("component").alias("b"))
    linked = connected_components(known.unionByName(_links_in_families(open_groups, sets, percent)))
    release(joined, open_groups)
    return linked
