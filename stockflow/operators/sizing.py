"""Broadcasting only what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a metadata-sized side (snapshot ids, file splits) may have and still be
# broadcast; a few bytes to a few hundred bytes per row.
BROADCAST_MAX_ROWS = 200_000
# Sides that hold nothing but one 64-bit number per row may be longer.
BROADCAST_MAX_NUMBERS = 4_000_000


def broadcast_if_small(side: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``side`` marked for broadcast if it has at most ``max_rows`` rows.

    The count runs on the small side only. Beyond the bound the side is
    returned as it is: Spark then shuffles both sides, and adaptive execution
    splits a skewed key's partition.
    """
    return F.broadcast(side) if side.limit(max_rows + 1).count() <= max_rows else side


def semi_join_small(big: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``big`` whose key is in ``keys``, broadcasting ``keys`` when it is small."""
    return big.join(broadcast_if_small(keys), on, "left_semi")
