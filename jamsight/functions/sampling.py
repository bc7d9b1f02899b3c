"""Repeatable hash-based sampling keys.

A row's sampling key is the first 8 hex digits of ``md5(seed || ':' || id)``
read as an unsigned 32-bit number.  It depends only on the seed and the row's
identity, never on partitioning, file order or cluster size, so a sample is
the same on every run, and copies of a row are kept or dropped together.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 1 << 32


def sample_hash(id_text: Column, seed: int = 42) -> Column:
    """Unsigned 32-bit sampling key of an id given as text."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_text))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def in_fraction(key: Column, fraction: float) -> Column:
    """True when a sampling key falls in the lowest ``fraction`` of the range."""
    return key < F.lit(fraction * TWO_32)
