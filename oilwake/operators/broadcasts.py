"""Join hints that broadcast a DataFrame only when its row count is within a limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# For narrow rows such as keys and paths, this limits a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 250_000


def is_broadcastable(row_count: int) -> bool:
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join for a small, narrow DataFrame, or a sort-merge join for a large one.

    Spark's own estimate uses file size, which greatly underestimates well-compressed keys.
    """
    return F.broadcast(rows) if is_broadcastable(row_count) else rows.hint("merge")


def with_lookup_join_hint(tickers: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast or shuffle hash join on ``tickers`` to avoid sorting the larger bars side."""
    return (
        F.broadcast(tickers)
        if is_broadcastable(row_count)
        else tickers.hint("shuffle_hash")
    )
