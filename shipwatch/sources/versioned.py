"""Versioned, keyed result tables on plain Parquet.

A result table accepts repeated inserts of the same key; a read returns one
row per key: the highest version, then the latest insert.  Each write goes
to its own ``write_id`` partition with dynamic partition overwrite, so a
retried write replaces its own partial output and never touches earlier
writes, and earlier versions stay readable until a compaction rewrites the
table.  A ``_deleted`` marker withdraws a key (an alert that no longer
holds); the read drops a key whose latest row is such a marker.  A table can be
kept in step with a view: each sync writes only new and changed rows, and
markers for keys that the view no longer has.
"""

from __future__ import annotations

import time
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import floor_div

DELETED = "_deleted"
WRITE_ID = "write_id"
INSERTED_AT = "inserted_at"
DAY = "_day"


def day_number(col: str) -> Column:
    """UTC day number of a timestamp column (days since the epoch)."""
    return floor_div(F.unix_micros(col), 86400 * 1_000_000).cast("int")


def latest_rows(df: DataFrame, keys: list[str], order_cols: list[str],
                value_cols: list[str] | None = None) -> DataFrame:
    """One row per key (nulls are ordinary key values): the greatest ``order_cols``.

    Implemented as ``max`` of a struct that starts with the ordering columns,
    so it is a single partial-then-final aggregation: a hot key is combined
    map-side and never collected whole.  Remaining ties are broken by the
    values themselves, which makes the choice deterministic.
    """
    if value_cols is None:
        value_cols = [c for c in df.columns if c not in keys and c not in order_cols]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(c) for c in value_cols])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in value_cols],
                       *[F.col(f"_best._o{i}").alias(c) for i, c in enumerate(order_cols)])


def same_rows(left: str, right: str, fields: list[T.StructField]) -> Column:
    """Whether two struct columns agree in the given fields."""
    equal = F.lit(True)
    for f in fields:
        equal = equal & _same(F.col(f"{left}.{f.name}"), F.col(f"{right}.{f.name}"), f.dataType)
    return equal


def _same(left: Column, right: Column, data_type: T.DataType) -> Column:
    """Whether two values are equal; nulls are, and doubles that differ by rounding only."""
    if not isinstance(data_type, (T.DoubleType, T.FloatType)):
        return left.eqNullSafe(right)
    close = F.abs(left - right) <= 1e-9 * F.greatest(F.abs(left), F.abs(right))
    return left.eqNullSafe(right) | F.coalesce(close, F.lit(False))


def rows_with_keys(df: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``columns`` match a row of ``keys``, nulls matching nulls."""
    k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in columns]).distinct()
    return df.join(k, [df[c].eqNullSafe(k[f"_k_{c}"]) for c in columns], "left_semi")


class SyncCounts(NamedTuple):
    """What one sync wrote."""

    inserted: int
    updated: int
    withdrawn: int


class VersionedTable:
    """A keyed result table at ``path`` with ``version_col`` as the row version.

    With ``day_of`` the table is also partitioned by the UTC day of that key
    column, so that a read of some days leaves the others alone.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], version_col: str, day_of: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.version_col = version_col
        self.day_of = day_of
        self.schema = None  # of the last write, so that a table without rows reads as an empty frame

    def _stored(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:
            return None if self.schema is None else self.spark.createDataFrame([], self.schema)

    def last_insert_micros(self) -> int | None:
        """Latest ``inserted_at`` in the table, in microseconds (None when empty)."""
        stored = self._stored()
        if stored is None:
            return None
        row = stored.agg(F.max(F.unix_micros(INSERTED_AT)).alias("m")).first()
        return None if row is None else row["m"]

    def write(self, df: DataFrame, write_id: str | None = None, stamp_micros: int | None = None) -> int:
        """Append ``df`` as one write and return the number of rows written.

        Rows keep their own ``inserted_at`` when they have one; otherwise the
        write is stamped later than every row already stored.  Passing the
        same ``write_id`` again replaces that write, so retries are safe.
        An empty ``df`` leaves no data behind.  ``stamp_micros`` stamps the
        rows without reading the table first (for callers whose version
        column already orders the writes, like micro-batch ids).
        """
        if INSERTED_AT not in df.columns and stamp_micros is not None:
            df = df.withColumn(INSERTED_AT, F.timestamp_micros(F.lit(int(stamp_micros))))
        if INSERTED_AT not in df.columns:
            last = self.last_insert_micros()
            stamp = int(time.time() * 1_000_000)
            if last is not None and stamp <= last:
                stamp = last + 1
            df = df.withColumn(INSERTED_AT, F.timestamp_micros(F.lit(stamp)))
            write_id = write_id or f"w{stamp:020d}"
        write_id = write_id or f"w{int(time.time() * 1_000_000):020d}"
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, F.lit(False))
        self.schema = df.withColumn(WRITE_ID, F.lit(write_id)).schema
        obs = Observation(f"rows_{write_id}_{uuid.uuid4().hex[:12]}")
        out = df.withColumn(WRITE_ID, F.lit(write_id)).observe(obs, F.count(F.lit(1)).alias("rows"))
        days = [] if self.day_of is None else [DAY]
        (out.withColumns({DAY: day_number(self.day_of) for _ in days}).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*days, WRITE_ID).parquet(self.path))
        return int(obs.get.get("rows", 0))

    def delete(self, keys_df: DataFrame, write_id: str | None = None) -> int:
        """Withdraw the given keys with delete markers carrying a version."""
        return self.write(keys_df.withColumn(DELETED, F.lit(True)), write_id)

    def sync(self, view: DataFrame, compared: list[str] | None = None, write_id: str | None = None,
             scope: DataFrame | None = None) -> SyncCounts:
        """Bring the table in step with ``view``, which has one row per key, and count what that takes.

        Keys that the table does not hold are inserted, rows whose
        ``compared`` columns (all but the keys, by default) differ are written
        again, and keys that the view no longer has are withdrawn with a
        delete marker.  A sync that finds no difference writes no rows, so it
        can be repeated.  Both sides meet in one aggregation by key, in which
        nulls are ordinary values.  With ``scope``, values of some key columns,
        ``view`` stands for the stored rows with these values alone.
        """
        values = [c for c in view.columns if c not in self.keys]
        compared = values if compared is None else compared
        row = F.struct(*values)
        stored = self.read_latest()
        sides = view.select(*self.keys, row.alias("new"), F.lit(None).cast(T.StructType([view.schema[c] for c in values])).alias("old"))
        if stored is not None:
            if scope is not None:
                stored = rows_with_keys(stored, scope, scope.columns)
            sides = sides.unionByName(stored.select(*self.keys, row.alias("old")), allowMissingColumns=True)
        merged = sides.groupBy(*self.keys).agg(F.first("new", ignorenulls=True).alias("new"), F.first("old", ignorenulls=True).alias("old"))
        equal = same_rows("new", "old", [view.schema[c] for c in compared])
        change = (F.when(F.col("old").isNull(), F.lit("inserted")).when(F.col("new").isNull(), F.lit("withdrawn"))
                  .when(~equal, F.lit("updated")))
        counts = Observation(f"sync_{uuid.uuid4().hex[:12]}")
        changed = (merged.withColumn("change", change).where(F.col("change").isNotNull())
                   .observe(counts, *[F.count_if(F.col("change") == n).alias(n) for n in SyncCounts._fields]))
        kept = F.coalesce("new", "old")
        self.write(changed.select(*self.keys, *[kept[c].alias(c) for c in values], (F.col("change") == "withdrawn").alias(DELETED)),
                   write_id)
        return SyncCounts(*[int(counts.get.get(n) or 0) for n in SyncCounts._fields])

    def history(self) -> DataFrame | None:
        """Every stored row, all versions and markers included."""
        return self._stored()

    def read_latest(self, value_cols: list[str] | None = None, days: list[int] | None = None, below=None) -> DataFrame | None:
        """One row per live key: greatest version, then latest insert.

        ``days`` restricts the read to these day numbers of a table with
        ``day_of``, and ``below`` to smaller versions.  None when nothing was
        ever written; empty after a write without rows.
        """
        stored = self._stored()
        if stored is None:
            return None
        if days is not None and DAY in stored.columns:
            stored = stored.where(F.col(DAY).isin(*days))
        if below is not None:
            stored = stored.where(F.col(self.version_col) < below)
        if value_cols is None:
            value_cols = [c for c in stored.columns
                          if c not in self.keys and c not in (self.version_col, INSERTED_AT, WRITE_ID, DELETED, DAY)]
        latest = latest_rows(stored, self.keys, [self.version_col, INSERTED_AT],
                             value_cols + [DELETED])
        return latest.where(~F.col(DELETED)).drop(DELETED)

    def compact_to(self, path: str) -> "VersionedTable":
        """Write the live latest rows (with their versions) as the first write of a new table at ``path``.

        Reads of the new table return the same rows as reads of this one,
        from one row per key instead of the whole history.  The old table is
        left as it is.
        """
        stored = self._stored()
        target = VersionedTable(self.spark, path, self.keys, self.version_col)
        if stored is None:
            return target
        values = [c for c in stored.columns if c not in self.keys
                  and c not in (self.version_col, INSERTED_AT, WRITE_ID, DELETED, DAY)]
        latest = latest_rows(stored, self.keys, [self.version_col, INSERTED_AT], values + [DELETED])
        target.write(latest.where(~F.col(DELETED)), write_id="compacted")
        return target
