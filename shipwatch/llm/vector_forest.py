"""Approximate nearest neighbours by inner product, from a forest of hash prefixes.

Every tree gives a vector a long string of symbols.  A symbol names the one of
some random directions, or its opposite, that lies closest to the vector, so
near vectors tend to share the start of their strings.  A tree is the sorted
array of its strings.  A query descends in all trees to the longest prefixes
that match, and ascends in all of them at once, symbol by symbol, until the
matches are enough.  How many are enough is measured: a sample of the queries
is also answered exactly.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import saved

TREES = 32
DIRECTIONS = 32
SYMBOL_BITS = 6  # 32 directions and their opposites
SYMBOLS = 8
LEVELS = [f"level_{i}" for i in range(1, SYMBOLS + 1)]
# Neighbours kept beyond those asked for, since candidates are first ranked by rounded vectors.
SPARE = 5


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1))


@cache
def _directions(width: int) -> np.ndarray:
    """The random directions of all symbols, orthogonal within a symbol where the width allows it."""
    drawn = np.random.default_rng(17).normal(size=(TREES * SYMBOLS, width, DIRECTIONS))
    drawn = np.linalg.qr(drawn)[0] if width >= DIRECTIONS else drawn / np.linalg.norm(drawn, axis=1, keepdims=True)
    return drawn.transpose(1, 0, 2).reshape(width, -1).astype(np.float32)


def _strings(points: np.ndarray) -> np.ndarray:
    """The strings of unit vectors, one column per tree, as numbers that sort like the strings."""
    out = np.zeros((len(points), TREES), np.int64)
    for row in range(0, len(points), 512):
        near = (points[row:row + 512].astype(np.float32) @ _directions(points.shape[1])).reshape(-1, DIRECTIONS)
        best = np.abs(near).argmax(1)
        symbols = (2 * best + (near[np.arange(len(near)), best] > 0)).reshape(-1, TREES, SYMBOLS)
        for place in range(SYMBOLS):
            out[row:row + 512] = out[row:row + 512] << SYMBOL_BITS | symbols[:, :, place]
    return out


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _hashed(values: str, top_norm: float, indexed: bool) -> Column:
    """Strings of all trees and a copy of the vector rounded to two bytes per component.

    One more coordinate gives all indexed vectors the same norm, which makes
    the largest inner product the smallest angle.
    """
    @F.arrow_udf("struct<strings: array<long>, code: binary, scale: float>")
    def run(column: pa.Array) -> pa.Array:
        rows = _matrix(column)
        squares = (rows**2).sum(1)
        last = np.sqrt(np.maximum(top_norm**2 - squares, 0)) if indexed else np.zeros(len(rows))
        points = np.c_[rows, last] / np.sqrt(squares + last**2)[:, None]
        scale = np.abs(rows).max(1) / 32767
        codes = np.rint(rows / scale[:, None]).astype(np.int16)
        return pa.StructArray.from_arrays([_lists(_strings(points)), pa.array([c.tobytes() for c in codes], pa.binary()),
                                           pa.array(scale.astype(np.float32))], ["strings", "code", "scale"])

    return run(values)


class Array:
    """One sorted array of strings, and the places where the prefixes of some queries begin and end in it."""

    def __init__(self, table: pa.Table):
        strings = table["string"].to_numpy()
        self.order = np.argsort(strings, kind="stable")
        self.strings = strings[self.order]

    def matches(self, strings: np.ndarray, level: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        open_bits = SYMBOL_BITS * (SYMBOLS - np.asarray(level, np.int64))
        low = strings >> open_bits << open_bits
        return np.searchsorted(self.strings, low), np.searchsorted(self.strings, low + (1 << open_bits))


def _count_matches(queries: pa.Table, index: pa.Table) -> pa.Table:
    """How many strings of one array share each number of symbols with each query."""
    array, strings = Array(index), queries["string"].to_numpy()
    counts = {}
    for level, name in enumerate(LEVELS, 1):
        low, high = array.matches(strings, level)
        counts[name] = pa.array(high - low)
    return pa.table({"query_id": queries["id"], **counts})


def _best_matches(queries: pa.Table, index: pa.Table, k: int) -> pa.Table:
    """The best of the strings that each query reaches in one array, scored by the rounded vectors."""
    array, strings, found = Array(index), queries["string"].to_numpy(), []
    rows = lambda table: np.frombuffer(b"".join(table["code"].to_pylist()), np.int16).reshape(table.num_rows, -1).astype(np.float32)
    points = (rows(index) * index["scale"].to_numpy()[:, None])[array.order] if index.num_rows else np.zeros((0, 1))
    ids = index["id"].to_numpy()[array.order]
    low, high = array.matches(strings, queries["level"].to_numpy())
    for query, vector, start, stop in zip(queries["id"].to_pylist(), rows(queries) if len(strings) else (), low, high):
        scores = points[start:stop] @ vector
        best = np.argpartition(-scores, k)[:k] if len(scores) > k else np.arange(len(scores))
        found.append((np.full(len(best), query), ids[start + best], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table({"query_id": columns[0], "point": columns[1], "score": columns[2].astype(np.float64)})


def _grid(index: DataFrame, queries: DataFrame, split_bits: int, group_rows: int):
    """Bring the strings of both sides together by tree and first bits, in groups of about ``group_rows`` a side.

    Crowded groups are dealt out: an indexed string goes to one part, which
    every query of the group visits.
    """
    shift = SYMBOL_BITS * SYMBOLS - split_bits

    def placed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("node", F.col("tree") * (1 << split_bits) + F.shiftright("string", shift))

    index, queries = placed(index), placed(queries)
    sizes = (index.select("node", F.lit(1).alias("i"), F.lit(0).alias("q")).union(queries.select("node", F.lit(0), F.lit(1)))
             .groupBy("node").agg(*[F.ceil(F.sum(c) / group_rows).alias(n) for c, n in (("i", "parts"), ("q", "blocks"))])
             .where("parts > 0 and blocks > 0"))  # at most TREES * 2**SYMBOL_BITS rows
    one = lambda count: F.pmod(F.xxhash64("id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    left = queries.join(F.broadcast(sizes), "node").withColumns({"block": one("blocks"), "part": every("parts")})
    right = index.join(F.broadcast(sizes), "node").withColumns({"part": one("parts"), "block": every("blocks")})
    return left.drop("parts", "blocks").groupBy("node", "part", "block").cogroup(
        right.drop("parts", "blocks").groupBy("node", "part", "block"))


def _enough(points: DataFrame, asked: DataFrame, totals: DataFrame, k: int, recall: float, sample: int) -> int | None:
    """The smallest number of matches with which a sample of queries finds this share of its true neighbours.

    The sample is compared with every vector.  None where only a search of
    everything would do.
    """
    chosen = asked.orderBy(F.xxhash64("id"), "id").limit(sample).select("id", "values", "strings").toArrow()
    if not chosen.num_rows:
        return None
    ids, vectors, strings = chosen["id"].to_numpy(), _matrix(chosen["values"]), _matrix(chosen["strings"])

    def nearest(batches):
        for batch in batches:
            rows, keys, own = _matrix(batch.column("values")), _matrix(batch.column("strings")), batch.column("id").to_numpy()
            if not len(rows):
                continue
            for query, key, name in zip(vectors, strings, ids):
                scores = np.where(own == name, -np.inf, rows @ query)
                best = np.argpartition(-scores, k)[:k] if len(scores) > k else np.arange(len(scores))
                best = best[np.isfinite(scores[best])]
                apart = keys[best] ^ key
                level = sum(((apart >> SYMBOL_BITS * i) == 0).any(1).astype(np.int32) for i in range(SYMBOLS))
                yield pa.record_batch({"id": pa.array(np.full(len(best), name)), "score": pa.array(scores[best]),
                                       "level": pa.array(level, pa.int32())})

    found = points.select("id", "values", "strings").mapInArrow(nearest, "id long, score double, level int")
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score")))
    found = found.withColumn("rank", rank).where(F.col("rank") <= k).toPandas()
    counts = totals.where(F.col("query_id").isin(*ids.tolist())).toPandas().set_index("query_id")[LEVELS]
    counts = counts.reindex(found.id).fillna(0).to_numpy()
    for wanted in np.unique(counts[counts >= 2 * k]):
        reached = (counts >= wanted).sum(1)  # the deepest level with so many matches; level 0 matches everything
        if (found.level.to_numpy() >= reached).mean() >= recall:
            return int(wanted)
    return None


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95, sample: int = 256,
                    group_rows: int = 50_000) -> DataFrame:
    """The k nearest vectors found for each query, by inner product and without the query's own row.

    Both tables have vec_id (long, one row each) and values (arrays of finite
    doubles, all of one length and not all zero); ``queries`` are rows of
    ``vectors``.  Returns query_id, rank from 1, vec_id and the exact score;
    ties go to the smaller vec_id, and there are fewer rows where vectors run
    out.  Every vector is indexed, equal ones as one point.  The search is
    approximate: ``recall`` is the share of true neighbours that it aims at,
    measured on ``sample`` queries.
    """
    copies = F.row_number().over(Window.partitionBy("values").orderBy("vec_id"))
    points = (vectors.select("vec_id", "values").withColumn("copy", copies).where(F.col("copy") <= k + 1).groupBy("values")
              .agg(F.min("vec_id").alias("id"), F.collect_list("vec_id").alias("ids")))
    norm = F.sqrt(F.aggregate("values", F.lit(0.0), lambda total, x: total + x * x))
    count, top_norm = vectors.agg(F.count("*"), F.coalesce(F.max(norm), F.lit(1.0))).first()
    points = saved(points.select("id", "ids", "values", _hashed("values", top_norm, True).alias("h")).select("id", "ids", "values", "h.*"),
                   "vector-forest")
    asked = saved(queries.select(F.col("vec_id").alias("id"), "values", _hashed("values", top_norm, False).alias("h"))
                  .select("id", "values", "h.*"), "vector-forest")
    split_bits = min(SYMBOL_BITS, max(0, int(count // group_rows).bit_length()))

    index = points.select("id", F.posexplode("strings").alias("tree", "string"))
    every_tree = asked.select("id", F.posexplode("strings").alias("tree", "string"))
    counted = _grid(index, every_tree, split_bits, group_rows).applyInArrow(
        _count_matches, "query_id long, " + ", ".join(f"{n} long" for n in LEVELS))
    totals = saved(counted.groupBy("query_id").agg(*[F.sum(n).alias(n) for n in LEVELS]), "vector-forest")
    enough = _enough(points, asked, totals, k, recall, sample)

    level = F.lit(0) if enough is None else sum((F.coalesce(F.col(n), F.lit(0)) >= enough).cast("int") for n in LEVELS)
    ready = asked.join(totals, asked.id == totals.query_id, "left").select("id", "strings", "code", level.alias("level"))
    # At level 0 everything matches, and one tree holds it all.
    shift = SYMBOL_BITS * SYMBOLS - split_bits
    roots = ready.where("level = 0").select("id", "code", "level", F.lit(0).alias("tree"), F.explode(F.sequence(
        F.lit(0).cast("long"), F.lit((1 << split_bits) - 1).cast("long"))).alias("string")).withColumn("string", F.shiftleft("string", shift))
    deep = ready.where("level > 0").select("id", "code", "level", F.posexplode("strings").alias("tree", "string"))
    index = points.select("id", "code", "scale", F.posexplode("strings").alias("tree", "string"))
    if enough is None:
        index = index.where("tree = 0")
    wanted = k + 1 + SPARE
    scored = _grid(index, deep.unionByName(roots), split_bits, group_rows).applyInArrow(
        lambda a, b: _best_matches(a, b, wanted), "query_id long, point long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "point")
    found = (scored.groupBy("query_id", "point").agg(F.max("score").alias("score")).withColumn("place", F.row_number().over(best))
             .where(F.col("place") <= wanted))
    exact = F.aggregate(F.zip_with("asked", "values", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.select("query_id", "point").join(asked.select(F.col("id").alias("query_id"), F.col("values").alias("asked")), "query_id")
            .join(points.select(F.col("id").alias("point"), "ids", "values"), "point")
            .select("query_id", exact.alias("score"), F.explode("ids").alias("vec_id")).where("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
