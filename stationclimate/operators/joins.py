"""Joins against small tables whose size is checked before they are broadcast.

A table of one row per station or per fetched file is usually tiny next to
the lines it filters, but its size grows with the network, so it is not
broadcast on faith. The table is persisted and its exact size measured in
one job; it is broadcast only below a limit, and above it the join is a
plain shuffle join. Either way the small table is computed once, not once
per use; a lost executor's blocks are recomputed from its lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Largest table, in bytes of its values, that is broadcast to every executor.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Bytes counted per row for its fixed-width values and bookkeeping.
_ROW_OVERHEAD = 24


def measured_bytes(df: DataFrame) -> int:
    """Bytes of a table's values: string lengths plus a fixed amount per row."""
    strings = [F.length(f.name) for f in df.schema.fields if isinstance(f.dataType, StringType)]
    width = reduce(lambda a, b: a + F.coalesce(b, F.lit(0)), strings, F.lit(_ROW_OVERHEAD))
    total = df.agg(F.sum(width.cast("long")).alias("bytes")).first()["bytes"]
    return int(total or 0)


def checked_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """The table stored once, marked for broadcast when its measured size is under ``limit``."""
    stored, small = measure_small(df, limit)
    return F.broadcast(stored) if small else stored


def measure_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> tuple[DataFrame, bool]:
    """The table stored once, and whether its measured size is under ``limit``."""
    stored = df.persist(StorageLevel.MEMORY_AND_DISK)
    return stored, measured_bytes(stored) <= limit


def semi_join_checked(big: DataFrame, small: DataFrame, keys: str | list[str],
                      limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Rows of ``big`` whose keys appear in ``small``, broadcasting ``small`` only when it is small."""
    return big.join(checked_small(small, limit), keys, "left_semi")
