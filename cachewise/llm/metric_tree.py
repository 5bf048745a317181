"""Exact search for the vectors with the highest inner product, in M-trees.

Each tree holds some thousand vectors in pages. A node has a routing vector, the radius that
covers all below it, and the distance to its parent's routing vector; a page also stores each
vector's distance to the routing vector. By the triangle inequality these bound every inner
product from above. The search opens the most promising node first and skips nodes, pages and
single vectors whose bound is below the worst result so far, mostly without a new computation.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cachewise.operators.materialize import materialize
from cachewise.shipping import ensure_importable
from cachewise.sources.tables import read_table

TREE_VECTORS = 8192
PAGE_VECTORS = 128
FANOUT = 12
QUERY_BLOCK = 512
SCALE = 1024


def _distances(vectors: np.ndarray, center: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - center) ** 2).sum(axis=1))


def build_tree(ids: np.ndarray, vectors: np.ndarray, parent: np.ndarray | None = None) -> dict:
    """A node over all rows: a page where they fit in one, else up to ``FANOUT`` nodes below."""
    rng = np.random.default_rng(len(ids))
    center = vectors[rng.integers(len(ids))].astype(float)
    away = _distances(vectors, center)
    node = {"center": center, "radius": float(away.max()), "to_parent": 0.0 if parent is None else float(np.linalg.norm(center - parent))}
    if len(ids) > PAGE_VECTORS:
        routing = vectors[rng.choice(len(ids), FANOUT, replace=False)]
        nearest = np.argmin([_distances(vectors, r) for r in routing], axis=0)
        if np.bincount(nearest).max() == len(ids):  # all alike: split evenly
            nearest = np.arange(len(ids)) % FANOUT
        groups = [np.flatnonzero(nearest == k) for k in range(FANOUT)]
        return node | {"below": [build_tree(ids[g], vectors[g], center) for g in groups if len(g)]}
    return node | {"ids": ids, "vectors": vectors, "away": away}


def search_tree(tree: dict, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, scores)`` of the best ``k`` rows other than the query's own, ties to smaller ids."""
    length = float(np.linalg.norm(query)) * (1 + 1e-9)
    real = query.astype(float)
    ids, scores, worst = np.zeros(0, np.int64), np.zeros(0, np.int64), -np.inf
    top = float(real @ tree["center"])
    heap = [(-(top + length * tree["radius"]), 0, top, tree)]
    opened = 0
    while heap and -heap[0][0] + 1e-3 >= worst:
        _, _, at_center, node = heapq.heappop(heap)
        if "below" in node:
            for child in node["below"]:
                if at_center + length * (child["to_parent"] + child["radius"]) + 1e-3 < worst:
                    continue  # known from the stored distance alone
                own = float(real @ child["center"])
                opened += 1
                heapq.heappush(heap, (-(own + length * child["radius"]), opened, own, child))
            continue
        near = (at_center + length * node["away"] + 1e-3 >= worst) & (node["ids"] != query_id)
        ids = np.concatenate([ids, node["ids"][near]])
        scores = np.concatenate([scores, node["vectors"][near] @ query])
        best = np.lexsort((ids, -scores))[:k]
        ids, scores = ids[best], scores[best]
        worst = scores[-1] if len(ids) == k else -np.inf
    return ids, scores


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``(id, vector)`` with components floor(scale * x); rows with a null id, a null vector or a
    component that is null, infinite or not a number are left out."""
    finite: Column = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )


def _packed(size: int, pack):
    """Rows in groups of at most ``size`` vectors of one length, each group as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def flush(width: int) -> pa.RecordBatch:
            ids, rows = zip(*held.pop(width))
            data = pickle.dumps(pack(np.array(ids), np.array(rows, np.int64).reshape(len(ids), width)))
            return pa.RecordBatch.from_arrays([pa.array([width]), pa.array([data])], names=["width", "data"])

        for batch in batches:
            for i, v in zip(batch.column("id").to_pylist(), batch.column("vector")):
                values = v.values.to_numpy()
                held.setdefault(len(values), []).append((i, values))
                if len(held[len(values)]) == size:
                    yield flush(len(values))
        for width in list(held):
            yield flush(width)

    return run


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, queries in zip(batch.column("tree"), batch.column("queries")):
                root = pickle.loads(tree.as_py())
                for query_id, query in zip(*pickle.loads(queries.as_py())):
                    ids, scores = search_tree(root, query_id, query, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(ids), query_id)), pa.array(ids), pa.array(scores)], names=["query_id", "vec_id", "score"]
                    )

    return run


def nearest_by_product(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` rows of ``vectors`` with the highest
    inner product, all if fewer, ties to the smaller id; a row with the query's own id takes no part.

    Both inputs are ``(id, vector)`` from :func:`whole_vectors`. Vectors are only compared with
    others of the same length. Every tree meets every block of queries, as a query can match
    anywhere; each tree passes on at most ``k`` rows a query."""
    ensure_importable(vectors.sparkSession)
    trees = materialize(vectors.mapInArrow(_packed(TREE_VECTORS, build_tree), "width long, data binary"))
    blocks = materialize(queries.mapInArrow(_packed(QUERY_BLOCK, lambda ids, rows: (ids, rows)), "width long, data binary"))
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (
        trees.select("width", F.col("data").alias("tree"))
        .join(blocks.select("width", F.col("data").alias("queries")), "width")
        .repartition(parts).mapInArrow(_search(k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all embeddings."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return nearest_by_product(vectors.filter(F.col("id") % 100 == 0), vectors)
