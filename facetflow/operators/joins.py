"""Join helpers with explicit size guards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast on our say-so.  Above it
# the join is left to the planner (sort-merge, or AQE's runtime broadcast
# when the measured size turns out small).
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it has at most ``max_rows`` rows.

    Meant for reference tables such as the rate sheet; the count reads only
    that small table.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
