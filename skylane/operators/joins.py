"""Joins with a size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest small side, in bytes of its text columns, that is shipped to every task.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def measured_bytes(df: DataFrame) -> int:
    """Rows times a rough row width: the summed length of the row's JSON text.
    One aggregation over the (small) side; nothing is collected but one number."""
    size = df.select(F.sum(F.length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
                           ).alias("b")).first()[0]
    return int(size or 0)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its measured
    size is under ``limit_bytes``; beyond that the planner's shuffle join (and
    adaptive execution's skew splitting) handles it."""
    if measured_bytes(small) <= limit_bytes:
        small = F.broadcast(small)
    return big.join(small, on, how)
