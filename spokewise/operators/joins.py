"""Join helpers with a checked broadcast.

Dimension tables here (current stations, station zones, zone edges, profiles
per station) grow with the number of stations, not with the number of trips.
They are broadcast only after a row count proves them small; beyond the bound
the join falls back to a shuffle join, where adaptive execution splits skewed
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df``.

    The count reads at most ``max_rows + 1`` rows of the small side.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small dimension table once and cut its lineage.

    The rows go to the session's checkpoint folder (shared storage on a
    cluster), so later counts, broadcasts and joins read them instead of
    recomputing the plan, and a lost executor does not lose them.
    """
    from spokewise.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
