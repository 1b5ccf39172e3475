"""Exact search for the largest inner products with M-trees."""

from __future__ import annotations

import heapq
import pickle
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.llm.texts import work_table

PAGE = 512  # entries of a node
SLACK = 1e-6  # relative allowance for rounding in distances; scores themselves are exact


@dataclass
class Page:
    """A node of the tree.  Distances are to the object that stands for the node in its parent."""

    centres: np.ndarray
    to_parent: np.ndarray
    radii: np.ndarray | None = None  # inner pages only
    children: list[Page] = field(default_factory=list)
    ids: np.ndarray | None = None  # leaves only


def distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, ((vectors - centre) ** 2).sum(1)))


def build(ids: np.ndarray, vectors: np.ndarray, parent: np.ndarray) -> Page:
    """Bulk-load a tree: deal the vectors to the nearest of a page of routing objects, and each share likewise."""
    if len(ids) <= PAGE:
        return Page(vectors, distances(vectors, parent), ids=ids)
    routes = vectors[np.linspace(0, len(ids) - 1, min(PAGE, -(-len(ids) // PAGE) + 1)).astype(int)]
    nearest = np.argmin((routes**2).sum(1) - 2 * vectors @ routes.T, 1)
    if np.bincount(nearest).max() == len(ids):  # all alike: any split will do
        nearest = np.arange(len(ids)) * len(routes) // len(ids)
    shares = [np.flatnonzero(nearest == r) for r in range(len(routes))]
    kept = [(routes[r], share) for r, share in enumerate(shares) if len(share)]
    centres = np.array([centre for centre, _ in kept])
    radii = np.array([distances(vectors[share], centre).max() for centre, share in kept])
    return Page(centres, distances(centres, parent), radii, [build(ids[share], vectors[share], centre) for centre, share in kept])


def search(tree: Page, root: np.ndarray, query: np.ndarray, own_id: int, length: float, k: int) -> list[tuple[int, int]]:
    """The ``k`` best (score, vec_id) of a tree for one query, best first, ties to smaller ids.

    All vectors of the tree have the same ``length`` in one more dimension, so
    the nearest are those with the largest inner product.  Pages are visited in
    the order of their smallest possible distance.  An entry is skipped without
    computing its distance when the stored distance to its parent already puts
    it out of reach.
    """
    best: list[tuple[int, int]] = []  # a heap of (score, -vec_id), the worst first
    total = float(query @ query) + length**2
    reach = np.inf
    waiting = [(0.0, 0, tree, float(np.sqrt(((query - root) ** 2).sum())))]
    pushed = 1
    while waiting and waiting[0][0] <= reach:
        _, _, page, to_parent = heapq.heappop(waiting)
        apart = np.abs(page.to_parent - to_parent)
        if page.ids is None:
            near = np.flatnonzero(apart - page.radii <= reach)
            to_centre = distances(page.centres[near], query)
            for i, distance, bound in zip(near.tolist(), to_centre.tolist(), (to_centre - page.radii[near]).tolist(), strict=True):
                if bound <= reach:
                    heapq.heappush(waiting, (bound, pushed, page.children[i], distance))
                    pushed += 1
            continue
        near = np.flatnonzero(apart <= reach)
        scores = page.centres[near, :-1] @ query[:-1]
        if len(best) == k:
            good = scores >= best[0][0]
            near, scores = near[good], scores[good]
        for vec_id, score in zip(page.ids[near].tolist(), scores.tolist(), strict=True):
            if vec_id != own_id:
                if len(best) < k:
                    heapq.heappush(best, (int(score), -vec_id))
                elif (int(score), -vec_id) > best[0]:
                    heapq.heapreplace(best, (int(score), -vec_id))
        if len(best) == k:
            reach = np.sqrt(max(0.0, total - 2 * best[0][0])) * (1 + SLACK) + SLACK
    return [(score, -negative) for score, negative in sorted(best, reverse=True)]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, vectors_per_tree: int = 8192, queries_per_block: int = 512) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product, exactly.

    Both inputs have ``vec_id`` and ``vector``, an array of whole numbers.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller ``vec_id``, and a query never finds its own id.  Fewer than
    ``k`` candidates are all returned.  Null ids and null vectors take no part,
    and shorter vectors count as filled up with zeros.  Repeated vectors are
    candidates each; a repeated query is asked once.  Components may be of any
    size as long as the scores fit a bigint.

    Vectors are dealt at random into trees of about ``vectors_per_tree``, each
    built once.  Every tree meets the queries in blocks, and the best of all
    trees are ranked for each query.
    """
    vectors = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).select(F.col("vec_id").cast("long"), "vector")
    queries = queries.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).groupBy(F.col("vec_id").cast("long").alias("query_id")).agg(F.min("vector").alias("vector"))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    n, longest, width = vectors.agg(F.count("*"), F.max(norm), F.max(F.size("vector"))).first()
    n_queries, query_width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    length, width = float(np.sqrt(longest or 0)), max(width or 0, query_width or 0)
    n_trees, n_blocks = -(-n // vectors_per_tree) or 1, -(-n_queries // queries_per_block) or 1

    def matrix(column: pd.Series) -> np.ndarray:
        out = np.zeros((len(column), width + 1))
        for i, vector in enumerate(column):
            out[i, : len(vector)] = vector
        return out

    def build_tree(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        points = matrix(group["vector"])
        points[:, -1] = np.sqrt(np.maximum(0, length**2 - (points**2).sum(1)))
        root = points[0]
        return pd.DataFrame({"tree": [key[0]], "pages": [pickle.dumps((root, build(group["vec_id"].to_numpy(), points, root)))]})

    def search_tree(trees: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for pages in trees["pages"]:
            root, tree = pickle.loads(pages)
            for query_id, query in zip(block["query_id"].tolist(), matrix(block["vector"]), strict=True):
                rows += [(query_id, vec_id, score) for score, vec_id in search(tree, root, query, query_id, length, k)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    dealt = vectors.withColumn("tree", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_trees)))
    trees = work_table(dealt.groupBy("tree").applyInPandas(build_tree, "tree long, pages binary"), "trees")
    met = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    asked = queries.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_trees - 1).cast("long"))).alias("tree"),
        F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)).cast("int").alias("block"),
        "query_id",
        "vector",
    )
    found = met.groupBy("tree", "block").cogroup(asked.groupBy("tree", "block")).applyInPandas(search_tree, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Embeddings as whole numbers, floor(scale * x); those with null or non-finite components are left out."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * scale)).alias("vector")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = whole_numbers(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 20 == 0))
