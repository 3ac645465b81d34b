"""Broadcasting only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The action catalogue is bounded by the marketplace (about ten thousand
# listings); a million rows leaves a wide margin and still fits comfortably in
# executor memory as a hash table.
CATALOGUE_BROADCAST_ROWS = 1_000_000

# Tables keyed by repository (repositories, exclusions, eligible names) or by
# action and tag (tags).  They grow slowly compared with the corpus; up to
# this many rows they are broadcast, so a repository or action that holds a
# third of all references never meets in one shuffle partition.  Above it the
# join shuffles and adaptive execution splits the skewed partitions.
KEYED_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = CATALOGUE_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    Every task counts its own rows, so no rows move for the check (a limit
    would first gather them in one task).  Above the bound the join falls back
    to a shuffle join that adaptive execution can still turn into a broadcast
    at run time.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def join_small(
    big: DataFrame, small: DataFrame, on: list[str] | str, how: str, max_rows: int = KEYED_BROADCAST_ROWS
) -> DataFrame:
    """``big.join(small, on, how)`` with ``small`` broadcast when it has at most ``max_rows`` rows."""
    return big.join(broadcast_if_small(small, max_rows), on, how)
