"""Joins of the sample tables with small side tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Side tables up to this many rows are broadcast; larger ones are joined by a
# shuffle, where adaptive execution splits any skewed key's partition.
BROADCAST_MAX_ROWS = 200_000


def join_side_table(big: DataFrame, side: DataFrame, on: Sequence[str], how: str = "left",
                    max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``side`` onto ``big``, broadcasting it only when its measured size allows.

    Roster, threshold and session tables grow slowly, but nothing bounds them,
    so the row count is checked (a cheap job on an already small table) before
    choosing the broadcast; beyond the limit the join is a shuffle join.
    """
    if side.limit(max_rows + 1).count() <= max_rows:
        return big.join(F.broadcast(side), list(on), how)
    return big.join(side, list(on), how)
