"""Hard negatives: rows of another label that score nearly as high as a positive.

Scores are inner products.  With one more component, which makes all rows
equally long, a higher product is a shorter distance, and a window of scores
is a ring around the anchor.  Rows lie in a tree: each split point takes the
rows nearest to it and knows the nearest and farthest distance from itself
to the rows of every sibling.  A sibling whose distances cannot meet the ring
is skipped, so the rows found are those of scoring everything.

The top of the tree is fitted on a bounded sample, and every row is placed
in it.  A large subtree is divided into slabs of bounded size; the tree goes
on inside each slab.  Anchors travel in batches to the slabs that may hold
their partners.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.storage import stored

#: Rows on which the split points at the top are fitted, and how many there are at most.
SAMPLE_ROWS = 2_048
TOP_POINTS = 64
#: Rows of a slab on average, split points inside it, rows of a leaf, and levels at most.
SLAB_ROWS = 8_192
POINTS = 8
LEAF_ROWS = 256
LEVELS = 12
BATCH_ROWS = 1_024
#: Share of the longest distance by which rounding may move one.
ROUNDING = 1e-6

ROW = np.dtype([("id", "i8"), ("label", "i8"), ("width", "i8")])
QUERY = np.dtype([("id", "i8"), ("of", "i8"), ("label", "i8"), ("width", "i8"), ("low", "f8"), ("high", "f8")])
PLACED = "id long, label long, width long, vector binary, anchor boolean, cell int"


@dataclass(frozen=True)
class Space:
    """Number of components, and the squared length to which the extra one brings all rows."""

    width: int
    square: float

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.square - np.square(vectors).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def distances(self, squares: np.ndarray | float, products: np.ndarray) -> np.ndarray:
        """Distances to rows of this space from points with these ``squares`` of length."""
        return np.sqrt(np.maximum(squares + self.square - 2 * products, 0))

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self.distances(self.square, a @ b.T)

    @property
    def rounding(self) -> float:
        return ROUNDING * 2 * np.sqrt(self.square)


def far_apart(points: np.ndarray, space: Space, n: int) -> np.ndarray:
    """Places of up to ``n`` different ``points``, each the farthest from those before it."""
    chosen, gaps = [0], space.between(points, points[:1])[:, 0]
    while len(chosen) < n and gaps.max() > space.rounding:
        chosen.append(int(gaps.argmax()))
        gaps = np.minimum(gaps, space.between(points, points[chosen[-1:]])[:, 0])
    return np.array(chosen)


@dataclass
class Node:
    """Split points (as rows), their subtrees and the distances from each point to each subtree."""

    points: np.ndarray
    subtrees: list[Node | np.ndarray]
    least: np.ndarray
    most: np.ndarray


def grow(lifted: np.ndarray, space: Space, rows: np.ndarray, level: int = 0) -> Node | np.ndarray:
    """Tree over ``rows``; a leaf is the rows themselves."""
    if len(rows) <= LEAF_ROWS or level == LEVELS:
        return rows
    tried = rows[:: max(1, len(rows) // (4 * POINTS))]
    points = tried[far_apart(lifted[tried], space, POINTS)]
    gaps = space.between(lifted[rows], lifted[points])
    nearest = gaps.argmin(axis=1)
    if len(filled := np.unique(nearest)) < 2:
        return rows
    own = [nearest == j for j in filled]
    least, most = (np.stack([f(gaps[o], axis=0) for o in own], axis=1) for f in (np.min, np.max))
    return Node(points, [grow(lifted, space, rows[o], level + 1) for o in own], least, most)


def may_meet(gaps: np.ndarray, near: np.ndarray, far: np.ndarray, least: np.ndarray, most: np.ndarray, slack: float) -> np.ndarray:
    """Whether rings ``near`` to ``far`` around anchors can hold rows of a subtree.

    ``gaps`` are the distances from anchors to split points, ``least`` and
    ``most`` those from the split points to the subtree's rows.
    """
    near, far = near[:, None] - slack, far[:, None] + slack
    return ((gaps - far <= most) & (gaps + far >= least) & (near - gaps <= most)).all(axis=1)


class Search:
    """Best partners of a batch of anchors among the rows of one slab."""

    def __init__(self, space: Space, queries: np.ndarray, vectors: np.ndarray, k: int, same_label: bool):
        self.space, self.queries, self.vectors, self.same_label = space, queries, vectors, same_label
        self.squares = np.square(vectors).sum(axis=1)
        self.near = space.distances(self.squares, queries["high"])
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def visit(self, node: Node | np.ndarray, asked: np.ndarray, rows: np.ndarray, vectors: np.ndarray) -> None:
        if isinstance(node, np.ndarray):
            return self.score(asked, rows[node], vectors[node])
        gaps = self.space.distances(self.squares[asked, None], self.vectors[asked] @ vectors[node.points].T)
        for subtree, least, most in zip(node.subtrees, node.least.T, node.most.T):
            worth = np.maximum(self.queries["low"][asked], self.scores[asked, -1])
            far = self.space.distances(self.squares[asked], worth)
            open_ = may_meet(gaps, self.near[asked], far, least, most, self.space.rounding)
            if open_.any():
                self.visit(subtree, asked[open_], rows, vectors)

    def score(self, asked: np.ndarray, rows: np.ndarray, vectors: np.ndarray) -> None:
        queries, fresh = self.queries[asked][:, None], self.vectors[asked] @ vectors.T
        fits = (fresh >= queries["low"]) & (fresh <= queries["high"]) & (queries["id"] != rows["id"])
        fits &= (queries["width"] == rows["width"]) & ((queries["label"] == rows["label"]) == self.same_label)
        some = fits.any(axis=1)
        asked, fresh = asked[some], np.where(fits[some], fresh[some], -np.inf)
        scores = np.concatenate([self.scores[asked], fresh], axis=1)
        ids = np.concatenate([self.ids[asked], np.broadcast_to(rows["id"], fresh.shape)], axis=1)
        best = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[asked], self.ids[asked] = (np.take_along_axis(x, best, axis=1) for x in (scores, ids))


def record_batch(names: str, types: list[pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names.split())


class NegativeIndex:
    """All rows of a table in one tree, ready to be searched."""

    def __init__(self, vectors: DataFrame, anchor: Column):
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = vectors.where(finite & F.col("label").isNotNull()).select(
            F.col("id").cast("long"), F.col("label").cast("long"), "vector", F.coalesce(anchor, F.lit(False)).alias("anchor")
        )
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        n, width, longest = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
        self.space = Space(max(1, width or 0), longest or 0.0)
        sample = rows.orderBy(F.xxhash64("id"), "id").select("vector").limit(SAMPLE_ROWS).toArrow().column(0)
        points = self.space.lifted(self.matrix(sample.combine_chunks()) if len(sample) else np.zeros((1, self.space.width)))
        self.points = points[far_apart(points, self.space, min(TOP_POINTS, -(-n // SLAB_ROWS)))]
        self.rows = stored(self.place(rows), "placed-vectors")
        sizes = self.rows.groupBy("cell").count().select("cell", F.ceil(F.col("count") / SLAB_ROWS).alias("slabs"))
        self.slabs_of = dict(sizes.collect())  # one row for each split point
        self.slabs = stored(self.pack(sizes), "vector-slabs")
        ranges = (
            self.slabs.select("cell", F.posexplode(F.arrays_zip("least", "most")))
            .groupBy("cell", "pos")
            .agg(F.min("col.least"), F.max("col.most"))
        )
        self.least, self.most = np.full((2, len(self.points), len(self.points)), np.inf)
        for cell, point, least, most in ranges.collect():  # one row for each pair of split points
            self.least[point, cell], self.most[point, cell] = least, most

    def matrix(self, arrays: pa.ListArray) -> np.ndarray:
        """Vectors as rows of one width; shorter ones end in zeros."""
        widths = arrays.value_lengths().to_numpy()
        out = np.zeros((len(arrays), self.space.width))
        out[np.arange(self.space.width) < widths[:, None]] = arrays.flatten().to_numpy()
        return out

    def place(self, rows: DataFrame) -> DataFrame:
        """Every row with the split point nearest to it."""
        space, points, matrix = self.space, self.points, self.matrix

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = matrix(batch.column(2))
                cells = space.between(space.lifted(vectors), points).argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(batch.column(2).value_lengths().cast(pa.int64())),
                     pa.array([v.tobytes() for v in vectors], pa.binary()), batch.column(3), pa.array(cells, pa.int32())],
                    names=["id", "label", "width", "vector", "anchor", "cell"],
                )

        return rows.mapInArrow(assign, PLACED)

    def pack(self, sizes: DataFrame) -> DataFrame:
        """Slabs with their rows and the distances from each split point to them."""
        space, points = self.space, self.points
        slab = F.pmod(F.xxhash64("id"), F.col("slabs")).cast("int").alias("slab")

        def join_rows(rows: pa.Table) -> pa.Table:
            heads = np.zeros(len(rows), ROW)
            for name in ROW.names:
                heads[name] = rows[name].to_numpy()
            data = b"".join(rows["vector"].to_pylist())
            gaps = space.between(space.lifted(np.frombuffer(data).reshape(-1, space.width)), points)
            key = [rows[c][0].as_py() for c in ("cell", "slab")]
            types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.float64()), pa.list_(pa.float64())]
            row = (*key, heads.tobytes(), data, gaps.min(axis=0), gaps.max(axis=0))
            return pa.Table.from_batches([record_batch("cell slab rows vectors least most", types, [row])])

        keyed = self.rows.join(F.broadcast(sizes), "cell").select("cell", slab, *ROW.names, "vector")
        return keyed.groupBy("cell", "slab").applyInArrow(
            join_rows, "cell int, slab int, rows binary, vectors binary, least array<double>, most array<double>"
        )

    def route(self, queries: DataFrame) -> DataFrame:
        """Batches of queries for every cell that may hold their partners, or for ``home`` alone where given."""
        space, points, least, most = self.space, self.points, self.least, self.most
        slabs_of = self.slabs_of

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                heads = np.zeros(len(batch), QUERY)
                for name in QUERY.names:
                    heads[name] = batch.column(name).to_numpy()
                vectors = np.frombuffer(b"".join(batch.column("vector").to_pylist())).reshape(len(batch), space.width)
                squares, homes = np.square(vectors).sum(axis=1), batch.column("home").to_numpy()
                gaps = space.distances(squares[:, None], vectors @ points[:, :-1].T)
                near, far = (space.distances(squares, heads[bound]) for bound in ("high", "low"))
                rows = []
                for cell, slabs in slabs_of.items():
                    open_ = (homes == cell) | (
                        (homes < 0) & may_meet(gaps, near, far, least[:, cell], most[:, cell], space.rounding)
                    )
                    for own in np.array_split(np.flatnonzero(open_), -(-int(open_.sum()) // BATCH_ROWS) or 1):
                        if len(own):
                            rows.append((cell, slabs, heads[own].tobytes(), vectors[own].tobytes()))
                types = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
                yield record_batch("cell slabs queries query_vectors", types, rows)

        ordered = queries.select(*QUERY.names, "vector", "home")
        sent = ordered.mapInArrow(send, "cell int, slabs int, queries binary, query_vectors binary")
        return sent.select("cell", F.explode(F.sequence(F.lit(0), F.col("slabs") - 1)).alias("slab"), "queries", "query_vectors")

    def search(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` best partners of each query: ``id``, ``of``, ``rank``, ``partner`` and ``score``."""
        space = self.space

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            last, tree = None, None
            for batch in batches:
                for i in range(len(batch)):
                    cell, slab, queries, query_vectors, rows, vectors = (c[i].as_py() for c in batch.columns)
                    queries, rows = np.frombuffer(queries, QUERY), np.frombuffer(rows, ROW)
                    query_vectors, vectors = (np.frombuffer(v).reshape(-1, space.width) for v in (query_vectors, vectors))
                    if last != (cell, slab):
                        last, tree = (cell, slab), grow(space.lifted(vectors), space, np.arange(len(rows)))
                    search = Search(space, queries, query_vectors, k, same_label)
                    search.visit(tree, np.arange(len(queries)), rows, vectors)
                    real = search.scores > -np.inf
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(queries[c], real.sum(axis=1))) for c in ("id", "of")]
                        + [pa.array(search.ids[real]), pa.array(search.scores[real].astype(np.int64))],
                        names=["id", "of", "partner", "score"],
                    )

        met = self.route(queries).join(self.slabs, ["cell", "slab"]).select(
            "cell", "slab", "queries", "query_vectors", "rows", "vectors"
        )
        ranked = Window.partitionBy("id", "of").orderBy(F.desc("score"), "partner")
        return (
            met.mapInArrow(find, "id long, of long, partner long, score long")
            .withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= k)
        )


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int, negatives: int, least_percent: int, most_percent: int
) -> DataFrame:
    """Hard negatives for each anchor and each of its best positives.

    ``vectors`` has ``id``, ``label`` and ``vector`` (doubles with whole
    values, so that scores are exact); ``anchor`` tells which rows are
    anchors.  An anchor's positives are the ``positives`` other rows of its
    label with the highest inner products.  Its negatives for one of them are
    the ``negatives`` highest rows of other labels whose product is
    ``least_percent`` to ``most_percent`` of the positive's.  Ties go to the
    smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null label, a null vector or a null or non-finite component
    take no part, and vectors of different lengths never meet.  Of anchors
    that share an id the one with the smallest label and vector counts, and
    none of them is its partner; other rows that repeat an id are partners
    each.  Other columns are ignored.
    """
    index = NegativeIndex(vectors, anchor)
    first = F.min(F.struct("label", "width", "vector", "cell")).alias("row")
    anchors = index.rows.where("anchor").groupBy("id").agg(first).select("id", "row.*")
    open_ended = {"of": F.lit(0).cast("long"), "low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    at_home = index.search(anchors.withColumns(open_ended).withColumn("home", F.col("cell")), positives, True)
    # Positives elsewhere count only if they reach the worst of a full list found at home.
    reached = at_home.where(F.col("rank") == positives).select("id", F.col("score").cast("double").alias("_reached"))
    bounded = anchors.withColumns(open_ended).join(reached, "id", "left").withColumns(
        {"low": F.coalesce("_reached", "low"), "home": F.lit(-1)}
    )
    best = stored(
        index.search(bounded, positives, True).select("id", F.col("partner").alias("of"), F.col("score").alias("positive_score")),
        "positives",
    )
    windows = anchors.join(best, "id").withColumns({
        "low": F.ceil(F.col("positive_score") * least_percent / 100).cast("double"),
        "high": F.floor(F.col("positive_score") * most_percent / 100).cast("double"),
        "home": F.lit(-1),
    }).where("low <= high")
    return index.search(windows, negatives, False).join(best, ["id", "of"]).select(
        F.col("id").alias("anchor_id"), F.col("of").alias("positive_id"), "rank",
        F.col("partner").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
