"""Deterministic per-row random draws for fault injection.

A draw depends only on the seed, the fault name and the row's ``event_id``,
so it is the same on every run, after any repartitioning and on task
retries, and copies sharing an event id are treated alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fault_hash(seed: int, name: str, id_col="event_id") -> Column:
    """First eight hex digits of ``md5('seed:name:event_id')`` as a long."""
    ident = F.col(id_col) if isinstance(id_col, str) else id_col
    text = F.concat(F.lit(f"{seed}:{name}:"), ident)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def fault_draw(seed: int, name: str, id_col="event_id") -> Column:
    """A uniform draw in [0, 1) from :func:`fault_hash`; null for a null id."""
    return fault_hash(seed, name, id_col) / F.lit(float(2 ** 32))
