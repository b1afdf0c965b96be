"""Exact top-k inner products with block-at-a-time pruning.

Vectors are stored in blocks of neighbouring ids with each term's largest
and smallest value.  From these a query gets an upper bound for every
block; it visits blocks from the highest bound down and stops once the
bound falls below its k-th best score.  Results are those of scoring all
pairs.

Blocks travel in slabs, queries in batches, both of bounded size.  Every
batch meets every slab, and only k rows for each query and slab go on to
the final ranking.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 128
SLAB_ROWS = 8_192
BATCH_ROWS = 1_024

PACKED = "lane int, width int, ids binary, vectors binary"


def packed(vectors: DataFrame, rows_each: int, lanes: int) -> DataFrame:
    """Vectors of one width packed into rows of at most ``rows_each``, in the order they come."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lane = TaskContext.get().partitionId() % lanes
        for batch in batches:
            ids = batch.column(0).to_numpy()
            arrays = batch.column(1)
            values, ends = arrays.flatten().to_numpy(), np.cumsum(arrays.value_lengths().to_numpy())
            widths = np.diff(ends, prepend=0)
            rows = []
            for width in np.unique(widths):
                same = np.flatnonzero(widths == width)
                for at in range(0, len(same), rows_each):
                    own = same[at : at + rows_each]
                    matrix = values[(ends[own] - width)[:, None] + np.arange(width)]
                    rows.append((lane, int(width), ids[own].tobytes(), matrix.tobytes()))
            if rows:
                types = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["lane", "width", "ids", "vectors"]
                )

    return vectors.mapInArrow(pack, PACKED)


def best_of_slab(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The k best scores of each query in one slab and their ids; -inf where there are fewer.

    A query never meets a vector with its own id; ties go to the smaller id.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    starts = np.arange(0, len(ids), BLOCK_ROWS)
    most, least = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    bounds += 1e-9 * np.abs(bounds)  # sums in another order may round below the true maximum
    visits = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    alive = np.arange(len(queries))
    for turn in range(len(starts)):
        block = visits[alive, turn]
        open_ = bounds[alive, block] >= scores[alive, -1]
        alive, block = alive[open_], block[open_]
        if not len(alive):
            break
        for b in np.unique(block):
            asked = alive[block == b]
            own = slice(starts[b], starts[b] + BLOCK_ROWS)
            fresh = queries[asked] @ vectors[own].T
            fresh[query_ids[asked][:, None] == ids[own][None, :]] = -np.inf
            all_scores = np.concatenate([scores[asked], fresh], axis=1)
            all_ids = np.concatenate([found[asked], np.broadcast_to(ids[own], fresh.shape)], axis=1)
            best = np.lexsort((all_ids, -all_scores))[:, :k]
            scores[asked] = np.take_along_axis(all_scores, best, axis=1)
            found[asked] = np.take_along_axis(all_ids, best, axis=1)
    return scores, found


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query: ``query_id``, ``rank`` (from 1), ``id``, ``score``.

    Both tables need ``id`` (long) and ``vector`` (array of double); a query
    skips the vectors with its own id and those of another length, and
    ties go to the smaller id.  Null or empty vectors and those with a null
    or non-finite component take no part.  A query with fewer than ``k``
    candidates returns them all.  Other columns are ignored.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    queries, vectors = (t.select("id", "vector").where((F.size("vector") > 0) & finite) for t in (queries, vectors))
    lanes = max(1, -(-vectors.count() // SLAB_ROWS))
    slabs = packed(vectors.repartitionByRange(lanes, "id"), SLAB_ROWS, lanes)
    batches = packed(queries, BATCH_ROWS, 1).select(
        F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"),
        "width",
        F.col("ids").alias("query_ids"),
        F.col("vectors").alias("query_vectors"),
    )

    def score(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups:
            for row in group.to_pylist():
                query_ids, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
                query_vectors, slab = (
                    np.frombuffer(row[c], np.float64).reshape(-1, row["width"]) for c in ("query_vectors", "vectors")
                )
                scores, found = best_of_slab(query_vectors, query_ids, slab, ids, k)
                real = scores > -np.inf
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, real.sum(axis=1))), pa.array(found[real]), pa.array(scores[real])],
                    names=["query_id", "id", "score"],
                )

    met = batches.join(slabs, ["lane", "width"]).select("width", "query_ids", "query_vectors", "ids", "vectors")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        met.mapInArrow(score, "query_id long, id long, score double")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
