"""Exact k-means clustering of whole-number vectors."""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.texts import work_table
from storeledger.llm.vector_search import whole_numbers

BLOCK = 4096  # vectors that travel and are compared together
SLACK = 1e-9  # relative allowance for rounding in bounds; distances that decide are exact
LARGEST = 2**63 - 1


def squared_distances(vectors: np.ndarray, centroids: list[list[int]]) -> np.ndarray:
    """Exact squared distance of each vector to each centroid."""
    largest = max(-int(vectors.min()), int(vectors.max()), *(abs(x) for c in centroids for x in c))
    if 4 * largest**2 * vectors.shape[1] < 2**53:  # every step below is a whole number that a double holds
        points, centres = vectors.astype(np.float64), np.array(centroids, np.float64)
        return (points**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points @ centres.T
    points = vectors.astype(object)  # numbers of any size
    return np.stack([((points - np.array(c, object)) ** 2).sum(1) for c in centroids], 1)


def nearest(vectors: np.ndarray, state: tuple | None, history: list[list[list[int]]]) -> tuple:
    """Nearest of the newest centroids for each vector, with ties to the smaller number.

    ``state`` holds, from earlier rounds, each vector's cluster, its distances
    to all centroids when they were last measured, and the round of that.  A
    centroid that has moved by some distance since then, in a straight line from
    where it was to where it is, cannot have come nearer by more than that.  Only
    vectors for which another centroid may thus be as near are measured again.
    """
    now = len(history) - 1
    if state is None:
        clusters, measured, when = np.zeros(len(vectors), np.int16), np.zeros((len(vectors), len(history[0]))), np.zeros(len(vectors), np.int16)
        unsure = np.arange(len(vectors))
    else:
        clusters, measured, when = (part.copy() for part in state)
        past = np.array(history, np.float64)
        moved = np.sqrt(((past[-1] - past) ** 2).sum(2))[when]
        own = np.arange(len(vectors)), clusters
        furthest = (measured[own] + moved[own])[:, None]
        rival = measured - moved - furthest <= SLACK * (measured + furthest)
        rival[own] = False
        unsure = np.flatnonzero(rival.any(1))
    if len(unsure):
        squares = squared_distances(vectors[unsure], history[-1])
        clusters[unsure] = squares.argmin(1)
        measured[unsure] = np.sqrt(squares.astype(np.float64))
        when[unsure] = now
    return clusters, measured, when


def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather the vectors of a task in blocks of numpy arrays."""
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK):
            part = batch.slice(first, BLOCK)
            vectors = part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1)
            small = vectors.astype(np.min_scalar_type(min(int(vectors.min()), -int(vectors.max()) - 1, -1)))
            yield pa.record_batch([pa.array([pickle.dumps((part.column("vec_id"), small, None))], pa.binary())], ["block"])


def assign(blocks: DataFrame, history: list[list[list[int]]]) -> DataFrame:
    """Blocks with every vector at its nearest centroid, and each cluster's size and sum of vectors as ``totals``."""
    k = len(history[0])

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column("block"):
                ids, vectors, state = pickle.loads(block.as_py())
                state = nearest(vectors, state, history)
                # A block's sum of 32-bit numbers fits 64 bits; larger ones are added as numbers of any size.
                values = vectors.astype(np.int64 if vectors.itemsize <= 4 else object)
                totals = []
                for j in range(k):
                    members = values[state[0] == j]
                    totals += [len(members), *(members.sum(0).tolist() if len(members) else [0] * vectors.shape[1])]
                yield pa.record_batch(
                    [pa.array([pickle.dumps((ids, vectors, state))], pa.binary()), pa.array([totals], pa.list_(pa.decimal128(38, 0)))],
                    ["block", "totals"],
                )

    return blocks.select("block").mapInArrow(assign_blocks, "block binary, totals array<decimal(38,0)>")


def moved_centroids(assigned: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The mean of each cluster, rounded down; an empty cluster keeps its centroid."""
    sums = assigned.select(F.posexplode("totals").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value")).collect()
    totals = [int(value) for _, value in sorted((row["place"], row["value"]) for row in sums)]
    width = len(centroids[0]) + 1
    clusters = [totals[j * width : (j + 1) * width] for j in range(len(centroids))]
    return [[s // n for s in sums] if n else old for (n, *sums), old in zip(clusters, centroids, strict=True)]


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, width: int = 64, seed: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """Cluster vectors of whole numbers around ``k`` centroids in ``rounds`` rounds of k-means.

    Takes ``vec_id`` and ``vector``, an array of bigint.  Returns the final
    centroids, numbered from 0, and a table with ``vec_id``, ``cluster`` and
    ``distance`` (squared Euclidean, null if too large for a bigint).

    The first centroids are the vectors whose ids have the smallest checksums
    with ``seed``; fewer than ``k`` vectors give fewer centroids.  Vectors that
    are null or do not have ``width`` components take no part.  Repeated rows
    count each; vectors with a null id are clustered but never begin a cluster
    while others can.  Ties go to the centroid with the smaller number, other columns
    are not looked at, and an empty table gives no rows and no centroids.

    Vectors stay where they are read: each round sends the centroids to them
    and brings back sizes and sums.  What a round knows of each vector is kept
    with it in Spark's cache, spilling to disk, and a lost part is computed
    again from the input.
    """
    kept = vectors.where(F.size("vector") == width).select(F.col("vec_id").cast("long"), "vector")
    by_checksum = F.asc_nulls_last(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256))
    history = [[row["vector"] for row in kept.orderBy(by_checksum, "vector").limit(k).collect()]]
    if not history[0]:
        return kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []

    blocks = kept.mapInArrow(pack_blocks, "block binary")
    held = []
    for _ in range(rounds):
        blocks = assign(blocks, history).persist(StorageLevel.MEMORY_AND_DISK)
        history.append(moved_centroids(blocks, history[-1]))
        held.append(blocks)
        if len(held) > 1:
            held.pop(0).unpersist()
        if history[-1] == history[-2]:  # later rounds would change nothing
            break

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column("block"):
                ids, vectors, state = pickle.loads(block.as_py())
                clusters, _, _ = nearest(vectors, state, history)
                distances = [0] * len(vectors)
                for j in np.unique(clusters).tolist():
                    members = np.flatnonzero(clusters == j)
                    for i, square in zip(members.tolist(), squared_distances(vectors[members], [history[-1][j]])[:, 0].tolist(), strict=True):
                        distances[i] = int(square) if square <= LARGEST else None
                yield pa.record_batch([ids, pa.array(clusters, pa.int32()), pa.array(distances, pa.int64())], ["vec_id", "cluster", "distance"])

    clustered = work_table(blocks.select("block").mapInArrow(measure, "vec_id long, cluster int, distance long"), "clusters")
    for old in held:
        old.unpersist()
    return clustered, history[-1]


def with_inertia(clustered: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Add the distances summed over each cluster and over all, and a digest of each vector's centroid.

    A sum is null if it, or a distance in it, is too large for a bigint.
    """
    if not centroids:
        empty = F.lit(0).cast("long")
        return clustered.select("*", empty.alias("cluster_inertia"), empty.alias("inertia"), F.lit("").alias("centroid_sha256"))
    whole = F.when(F.count("distance") == F.count("*"), F.sum(F.col("distance").cast("decimal(38,0)")))
    sums = {row["cluster"]: row["total"] for row in clustered.groupBy("cluster").agg(whole.alias("total")).collect()}

    def fitting(total) -> int | None:
        return int(total) if total is not None and total <= LARGEST else None

    by_cluster = [fitting(sums.get(j, 0)) for j in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return clustered.select(
        "*",
        F.get(F.array(*[F.lit(total).cast("long") for total in by_cluster]), "cluster").alias("cluster_inertia"),
        F.lit(None if None in sums.values() else fitting(sum(sums.values()))).cast("long").alias("inertia"),
        F.get(F.array(*map(F.lit, digests)), "cluster").alias("centroid_sha256"),
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings of 64 components around eight centroids."""
    return with_inertia(*cluster_vectors(whole_numbers(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), 1024)))
