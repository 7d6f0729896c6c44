"""Joins whose small side is broadcast only after its size has been checked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a checked side may have to be broadcast.
BROADCAST_MAX_ROWS = 1_000_000


def join_checked(
    big: DataFrame, small: DataFrame, on: Sequence[str] | str, how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only if it has at most ``max_rows`` rows.

    The row count is measured (one job over ``small``, which is expected to be
    an aggregate); beyond the bound the join is left to the planner, which
    shuffles both sides. Meant for sides such as lists of offending keys that
    are usually tiny but have no bound by construction.
    """
    bounded = small.limit(max_rows + 1).count() <= max_rows
    return big.join(F.broadcast(small) if bounded else small, on, how)
