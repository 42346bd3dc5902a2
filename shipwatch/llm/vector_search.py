"""Exact top-k search by inner product over a pivot-distance index.

One more coordinate gives all vectors the same norm, which turns the largest
inner product into the smallest distance.  Vectors are keyed by their nearest
pivot and the distance to it, sorted, and cut into annuli around the pivots.
A query starts in the annulus with the smallest possible distance; its k-th
best score so far and the triangle inequality then say which other annuli can
still hold a better vector, and the search stops where none can.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

# Slack for rounding in distances, as a share of the largest norm.
SLACK = 1e-6


def _matrix(column: pa.ChunkedArray | pa.Array, width: int | None = None) -> np.ndarray:
    """Rows of numbers, filled up with zeros to one width."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy()) if len(column) else np.zeros(0, np.int64)
    out = np.zeros((len(column), max(width or 0, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact in any case; beyond 64 bits they stop at the largest long."""
    largest = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * max(1, left.shape[1])
    if largest < 2**53:
        return np.rint(left @ right.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in side], object).reshape(side.shape) for side in (left, right)]
    return np.clip(whole[0] @ whole[1].T, -2**63, 2**63 - 1).astype(np.int64)


def _pivots(vectors: DataFrame, count: int, sample: int) -> np.ndarray:
    """Vectors far from each other, from a hashed sample of the rows."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("values").toArrow()
    points = _matrix(rows["values"]) if rows.num_rows else np.zeros((1, 1))
    chosen = [0]
    distance = ((points - points[0]) ** 2).sum(1)
    while len(chosen) < min(count, len(points)) and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, ((points - points[chosen[-1]]) ** 2).sum(1))
    return points[chosen]


def _top(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The k best vectors of one annulus for each query that it can still serve."""
    width = max((int(np.diff(t["values"].combine_chunks().offsets.to_numpy()).max(initial=0)) for t in (queries, vectors)), default=0)
    ids = vectors["vec_id"].to_numpy()
    found: list[tuple] = []
    scores = _products(_matrix(queries["values"], width), _matrix(vectors["values"], width))
    for query, row in zip(queries["vec_id"].to_pylist(), scores):
        near = np.flatnonzero(ids != query)
        if len(near) > k:  # keep all that tie with the k-th
            least = np.partition(row[near], len(near) - k)[len(near) - k]
            near = near[row[near] >= least]
        near = near[np.lexsort((ids[near], -row[near]))][:k]
        found += [(query, int(ids[i]), int(row[i])) for i in near]
    columns = list(zip(*found)) or [[], [], []]
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 16, annulus_rows: int = 8192,
                 pivot_sample: int = 4096, query_rows: int = 2048) -> DataFrame:
    """The k vectors with the largest inner product with each query, without the query's own row.

    Both tables have vec_id (long) and values (an array of doubles that hold
    whole numbers, none null or infinite); a shorter vector counts as filled
    up with zeros.  Returns query_id, rank from 1, vec_id and score; ties go
    to the smaller vec_id, and there are fewer rows where vectors run out.
    Every vector is indexed; only the pivots come from a sample of
    ``pivot_sample`` rows.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    norm = F.aggregate("values", F.lit(0.0), lambda total, x: total + x * x)
    top_norm = float(vectors.agg(F.max(norm)).first()[0] or 0.0)
    centres = _pivots(vectors, pivots, pivot_sample)
    extra = np.sqrt(np.maximum(top_norm - (centres**2).sum(1), 0))
    slack = SLACK * max(1.0, top_norm**0.5)

    def distances(column: pa.Array, indexed: bool) -> np.ndarray:
        """Distances to all pivots, with the coordinate that evens out the norms of indexed vectors."""
        values = _matrix(column, centres.shape[1])
        wide = np.zeros((len(centres), values.shape[1]))
        wide[:, :centres.shape[1]] = centres
        squares = (values**2).sum(1)
        last = np.sqrt(np.maximum(top_norm - squares, 0)) if indexed else np.zeros(len(values))
        products = values @ wide.T + last[:, None] * extra
        return np.sqrt(np.maximum((squares + last**2)[:, None] + top_norm - 2 * products, 0))

    @F.arrow_udf("struct<pivot: int, distance: double>")
    def nearest(column: pa.Array) -> pa.Array:
        away = distances(column, True)
        pivot = away.argmin(1)
        return pa.StructArray.from_arrays([pa.array(pivot, pa.int32()), pa.array(away[np.arange(len(away)), pivot])],
                                          ["pivot", "distance"])

    @F.arrow_udf("array<double>")
    def all_distances(column: pa.Array) -> pa.Array:
        away = distances(column, False)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(away) + 1) * away.shape[1], pa.int32()), pa.array(away.ravel()))

    def cut(batches):
        """Number the annuli: runs of rows with one pivot, at most ``annulus_rows`` long."""
        context, annulus, size, last = TaskContext.get(), -1, 0, None
        for batch in batches:
            numbers = []
            for pivot in batch.column("pivot").to_pylist():
                if pivot != last or size >= annulus_rows:
                    annulus, size, last = annulus + 1, 0, pivot
                size += 1
                numbers.append((context.partitionId() << 32) + annulus)
            yield batch.append_column("annulus", pa.array(numbers, pa.int64()))

    keyed = vectors.select("vec_id", "values", nearest("values").alias("at")).select("vec_id", "values", "at.*")
    index = (keyed.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
             .mapInArrow(cut, keyed.schema.add("annulus", "long")).checkpoint())
    annuli = index.groupBy("annulus", "pivot").agg(F.min("distance").alias("low"), F.max("distance").alias("high"))
    asked = queries.select("vec_id", "values", norm.alias("square"), all_distances("values").alias("away")).checkpoint()
    away = F.col("distance_to")
    bounds = (asked.select("vec_id", "square", F.posexplode("away").alias("pivot", "distance_to")).join(annuli, "pivot")
              .select("vec_id", "square", "annulus", F.greatest(F.lit(0.0), away - F.col("high"), F.col("low") - away).alias("bound"))
              .checkpoint())

    def search(routes: DataFrame) -> DataFrame:
        """Score the queries routed to each annulus, in blocks of about ``query_rows``."""
        routes = routes.select("vec_id", "annulus").join(asked.select("vec_id", "values"), "vec_id")
        blocks = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int")
        left = routes.select("vec_id", "values", F.col("annulus").alias("to_annulus"), blocks.alias("to_block")).groupBy(
            "to_annulus", "to_block")
        right = (index.select("annulus", "vec_id", "values")
                 .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))).groupBy("annulus", "block")
        return left.cogroup(right).applyInArrow(lambda a, b: _top(a, b, k), "query_id long, vec_id long, score long")

    query_blocks = max(1, -(-asked.count() // query_rows))
    home = bounds.groupBy("vec_id").agg(F.min(F.struct("bound", "annulus")).alias("home")).select("vec_id", "home.annulus")
    begun = search(home).checkpoint()
    kth = begun.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    # A vector with a higher score than the k-th lies within this distance.
    reach = F.sqrt(F.greatest(F.col("square") + top_norm - 2.0 * F.col("least"), F.lit(0.0))) + slack
    more = (bounds.join(home.withColumnRenamed("annulus", "seen"), "vec_id").where("annulus <> seen")
            .join(kth, F.col("vec_id") == F.col("query_id"), "left")
            .where(F.coalesce(F.col("n") < k, F.lit(True)) | (F.col("bound") <= reach)))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (begun.union(search(more)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
