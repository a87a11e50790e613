"""Size checks before broadcasting a side of a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold; beyond it the join shuffles instead.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` is within ``max_rows``.

    The count reads at most ``max_rows + 1`` rows, so the check stays cheap
    even when the side turns out large; then the join shuffles as usual.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
