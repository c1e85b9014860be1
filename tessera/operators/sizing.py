"""Broadcasting only what has a proven size bound.

A lookup table (IP ranges, region tiles, requests) is broadcast to every task when a
row count shows it is small; otherwise it is returned unchanged and Spark plans
a shuffle join, with adaptive execution splitting skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

DEFAULT_BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 256 << 20
#: What a value of no fixed width is taken to need.
TEXT_BYTES = 48


def row_bytes(side: DataFrame) -> int:
    """About how many bytes a row of ``side`` takes."""
    return sum(8 if isinstance(f.dataType, (NumericType, DatetimeType, BooleanType)) else TEXT_BYTES for f in side.schema)


def fits_broadcast(side: DataFrame, bound_rows: int, limit_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``bound_rows`` rows like those of ``side`` are few and small enough to broadcast."""
    return bound_rows <= limit_rows and bound_rows * row_bytes(side) <= BROADCAST_BYTES


def broadcast_if_small(side: DataFrame, bound_rows: int, limit_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``bound_rows`` (an upper bound on the rows of
    ``side``) is within ``limit_rows`` and such rows fit in BROADCAST_BYTES."""
    return F.broadcast(side) if fits_broadcast(side, bound_rows, limit_rows) else side
