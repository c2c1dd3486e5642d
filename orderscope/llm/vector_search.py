"""Exact top-k search by inner product over a pivot-distance index.

Each vector gets one more component that brings all vectors to the same
length; then the largest inner product with a query is the smallest distance
to it.  Vectors are keyed by their nearest pivot and their distance to it, and
sorted by that key, so a block of neighbouring rows is an annulus around a
pivot.  A query starts from the k-th best score within its own block.  By the
triangle inequality, an annulus [low, high] around a pivot at distance d from
the query holds nothing nearer than low - d or d - high; annuli are visited
from the nearest on, and a pivot is left as soon as that bound is worse than
the k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope.llm.tables import read_table
from orderscope.operators.staging import stage

#: Pivots, taken from the vectors by a hash of their ids.
PIVOTS = 32
#: Vectors in one annulus.
BLOCK_ROWS = 2048
#: Relative slack of the distance bounds against rounding.
SLACK = 1e-6

_BLOCK = "block long, pivot int, low double, high double, ids binary, vectors binary"
_QUERIES = "queries long, ids binary, vectors binary, least binary, reach array<struct<pivot: int, low: double, high: double, at: double>>"


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component as a double; null unless the vector
    has components and all are finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    return F.when(finite & (F.size(vector) > 0), whole)


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, short ones filled with zeros."""
    if len(lists) and len(lists.flatten()) == len(lists) * width:
        return np.asarray(lists.flatten(), dtype=np.float64).reshape(-1, width)
    out = np.zeros((len(lists), width))
    for i, row in enumerate(lists.to_pylist()):
        out[i, : len(row)] = row
    return out


def smallest_type(largest: float) -> str:
    """The smallest type that holds whole numbers up to ``largest``."""
    return next((t for t in ("i1", "i2", "i4") if largest <= np.iinfo(t).max), "f8")


def _unpack(vectors: bytes, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(vectors, kind).reshape(-1, width).astype(np.float64)


def _level(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The component that brings each vector to the common length."""
    return np.sqrt(np.maximum(longest - (vectors**2).sum(1), 0))


def _distances(squares: np.ndarray, products: np.ndarray, longest: float) -> np.ndarray:
    """Distances of points with these squared lengths to points of the common
    length, from their inner products."""
    return np.sqrt(np.maximum(squares[:, None] + longest - 2 * products, 0))


def build_index(vectors: DataFrame, pivots: np.ndarray, longest: float, width: int, kind: str) -> DataFrame:
    """Blocks of at most :data:`BLOCK_ROWS` vectors with the same nearest pivot
    and neighbouring distances to it."""
    pivot_level = _level(pivots, longest)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1), width)
            products = rows @ pivots.T + _level(rows, longest)[:, None] * pivot_level
            distance = _distances(np.full(len(rows), longest), products, longest)
            nearest = distance.argmin(1) if len(rows) else np.zeros(0, int)
            columns = [
                batch.column(0),
                pa.array(nearest, pa.int32()),
                pa.array(distance[np.arange(len(rows)), nearest]),
                pa.array([r.tobytes() for r in rows.astype(kind)], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "pivot", "distance", "vector"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            pivot = np.asarray(batch.column("pivot"))
            edges = np.flatnonzero(np.diff(pivot)) + 1
            out = []
            for first, last in zip([0, *edges], [*edges, len(pivot)]):
                for a in range(first, last, BLOCK_ROWS):
                    rows = batch.slice(a, min(BLOCK_ROWS, last - a))
                    distance = np.asarray(rows.column("distance"))
                    ids = np.asarray(rows.column("id"), dtype=np.int64).tobytes()
                    out.append((number, int(pivot[a]), distance.min(), distance.max(), ids, b"".join(rows.column("vector").to_pylist())))
                    number += 1
            if out:
                types = [pa.int64(), pa.int32(), pa.float64(), pa.float64(), pa.binary(), pa.binary()]
                names = ["block", "pivot", "low", "high", "ids", "vectors"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    keys = vectors.mapInArrow(keyed, "id long, pivot int, distance double, vector binary")
    ordered = keys.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id")
    return stage(ordered.mapInArrow(cut, _BLOCK), "vector-blocks")


def _scores(queries: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Inner products, and minus infinity for a query with itself."""
    return np.where(query_ids[:, None] == ids[None, :], -np.inf, queries @ rows.T)


def _kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    if scores.shape[1] < k:
        return np.full(len(scores), -np.inf)
    return np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]


def _radius(vectors: np.ndarray, least: np.ndarray, longest: float) -> np.ndarray:
    """How far from a query a score of ``least`` can lie."""
    return np.sqrt(np.maximum((vectors**2).sum(1) + longest - 2 * least, 0)) * (1 + SLACK) + SLACK


def start_queries(
    blocks: DataFrame, pivots: np.ndarray, longest: float, width: int, kind: str, k: int, every: int
) -> DataFrame:
    """The queries of each block with the k-th best score they have in it, and
    the distances from each pivot that they have to reach."""
    pivot_level = _level(pivots, longest)
    norms = (pivots**2).sum(1) + pivot_level**2

    def started(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for block, ids, vectors in zip(*(batch.column(c).to_pylist() for c in ("block", "ids", "vectors"))):
                ids, rows = np.frombuffer(ids, np.int64), _unpack(vectors, kind, width)
                asked = ids % every == 0
                if not asked.any():
                    continue
                queries = rows[asked]
                least = _kth_best(_scores(queries, rows, ids[asked], ids), k)
                radius = _radius(queries, least, longest)[:, None]
                away = np.sqrt(np.maximum((queries**2).sum(1)[:, None] + norms - 2 * queries @ pivots.T, 0))
                low, high = (away - radius).min(0), (away + radius).max(0)
                reach = [
                    {"pivot": p, "low": low[p], "high": high[p], "at": float(away[:, p].mean())} for p in range(len(pivots))
                ]
                out.append((block, ids[asked].tobytes(), queries.astype(kind).tobytes(), least.tobytes(), reach))
            if out:
                reach_type = pa.list_(
                    pa.struct([("pivot", pa.int32()), ("low", pa.float64()), ("high", pa.float64()), ("at", pa.float64())])
                )
                types = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), reach_type]
                names = ["queries", "ids", "vectors", "least", "reach"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return stage(blocks.select("block", "ids", "vectors").mapInArrow(started, _QUERIES), "vector-queries")


def visit_annuli(visits: DataFrame, pivots: np.ndarray, longest: float, width: int, kind: str, k: int) -> DataFrame:
    """(query_id, vec_id, score) of all rows that can be among the k best.

    ``visits`` are sorted by queries, pivot and gap, so one group of queries
    meets the annuli of a pivot from the nearest on and raises its bounds."""
    pivot_level = _level(pivots, longest)
    norms = (pivots**2).sum(1) + pivot_level**2

    def visited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, least = None, np.zeros(0)
        for batch in batches:
            found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for v in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                if current != (v["queries"], v["pivot"]):
                    current = (v["queries"], v["pivot"])
                    query_ids = np.frombuffer(v["query_ids"], np.int64)
                    queries = _unpack(v["query_vectors"], kind, width)
                    least = np.frombuffer(v["least"])
                    p = v["pivot"]
                    away = np.sqrt(np.maximum((queries**2).sum(1) + norms[p] - 2 * queries @ pivots[p], 0))
                gap = np.maximum(v["low"] - away, away - v["high"])
                open_ = gap <= _radius(queries, least, longest)
                if not open_.any():
                    continue
                ids = np.frombuffer(v["ids"], np.int64)
                scores = _scores(queries[open_], _unpack(v["vectors"], kind, width), query_ids[open_], ids)
                raised = np.maximum(least[open_], _kth_best(scores, k))
                least = least.copy()
                least[open_] = raised
                q, r = np.nonzero((scores >= raised[:, None]) & np.isfinite(scores))
                found.append((query_ids[open_][q], ids[r], scores[q, r]))
            if found:
                columns = [np.concatenate(c) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c.astype(np.int64)) for c in columns], ["query_id", "vec_id", "score"]
                )

    return visits.mapInArrow(visited, "query_id long, vec_id long, score long")


def search(
    table: DataFrame, k: int = 20, every: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` best partners of each row whose id is divisible by ``every``.

    Scores are inner products of floor(scale * x); equal scores go to the
    smaller id.  Returns query_id, rank (from 1), vec_id and score.  Vectors
    that are null, empty or hold null or non-finite components take no part;
    a shorter vector counts as filled up with zeros.  A row is no partner of
    rows with its own id.  An empty table gives no rows.
    """
    spark = table.sparkSession
    vectors = table.select(F.col(id_col).cast("long").alias("id"), whole_numbers(F.col(vector_col), scale).alias("vector"))
    vectors = vectors.where(F.col("vector").isNotNull() & F.col("id").isNotNull())
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    largest = F.array_max(F.transform("vector", F.abs))
    longest, width, most = vectors.agg(F.max(square), F.max(F.size("vector")), F.max(largest)).first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    pivots = _matrix(pa.array([r["vector"] for r in sample]), width)

    kind = smallest_type(most)
    blocks = build_index(vectors, pivots, longest, width, kind)
    queries = start_queries(blocks, pivots, longest, width, kind, k, every)
    reach = queries.select("queries", F.explode("reach").alias("reach")).select("queries", "reach.*")
    annuli = blocks.select("block", "pivot", F.col("low").alias("inner"), F.col("high").alias("outer"))
    met = reach.join(annuli, "pivot").where((F.col("inner") <= F.col("high")) & (F.col("outer") >= F.col("low")))
    visits = (
        met.select("queries", "block", F.greatest(F.col("inner") - F.col("at"), F.col("at") - F.col("outer")).alias("gap"))
        .join(blocks, "block")
        .join(
            queries.select("queries", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"), "least"),
            "queries",
        )
        .repartition("queries", "pivot")
        .sortWithinPartitions("queries", "pivot", "gap", "block")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = visit_annuli(visits, pivots, longest, width, kind, k)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners of every 20th embedding among all others."""
    return search(read_table(spark, folder, "embeddings"))
