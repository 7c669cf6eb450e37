"""Join helpers that broadcast a side only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may hold to be broadcast when its size is data-dependent.
BROADCAST_MAX_ROWS = 2_000_000


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for ``small`` if it has at most ``max_rows`` rows.

    The count is one cheap job over the (already small, filtered) side; beyond
    the bound the side is returned unhinted and Spark shuffles both sides.
    """
    n = small.count()
    return F.broadcast(small) if n <= max_rows else small
