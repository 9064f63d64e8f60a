"""Joins whose small side is broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from povista.sources.storage import workspace

# Largest row count a side may have to be broadcast to every executor. The
# sides broadcast here are narrow (a key and a few values, ~100 bytes per
# row), so this keeps a broadcast near 100 MB.
DEFAULT_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap even when
    the side is large.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                    materialize: bool = False) -> DataFrame:
    """``df`` marked for broadcast when small enough, else unchanged.

    Beyond the bound the join falls back to a shuffle join, where adaptive
    execution still converts it at run time or splits skewed keys. With
    ``materialize`` a derived side is checkpointed first, so the size check
    and the join read it once instead of computing it twice.
    """
    if materialize:
        workspace(df.sparkSession)
        df = df.checkpoint()
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
