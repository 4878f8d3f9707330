"""Size-checked broadcasts.

Spark's estimates follow the files behind a plan, not what is left after filters,
joins and aggregations.  So the side in question is stored once, its rows and
bytes are counted, and it is broadcast only if they stay under a bound;
otherwise the join is left to the planner, which shuffles and splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evmart.session import shared_root

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
VALUE_BYTES = 16
"""A value's share of a row in memory, beside the bytes of strings."""


def stored_bytes(stored: DataFrame) -> int:
    """Rows of a stored table in memory, measured by one pass over them."""
    texts = [F.octet_length(F.col(f"`{name}`").cast("string")) for name, kind in stored.dtypes if kind in ("string", "binary")]
    texts = [F.coalesce(F.sum(size), F.lit(0)) for size in texts]
    rows, *sizes = stored.agg(F.count(F.lit(1)), *texts).first()
    return rows * VALUE_BYTES * (len(stored.columns) + 1) + sum(sizes)


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """The table, stored in the shared folder, and broadcast if it measures at most ``max_bytes``."""
    shared_root(df.sparkSession)
    stored = df.checkpoint()
    return F.broadcast(stored) if stored_bytes(stored) <= max_bytes else stored
