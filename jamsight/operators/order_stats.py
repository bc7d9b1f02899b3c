"""Exact order statistics of a numeric column without collecting it.

The value at 1-based position ``r`` of the sorted column is found by narrowing
a range of values.  Each pass takes two approximate quantiles of the range on
either side of the position and counts the rows below, at, between and above
them.  Either one of the two is the value, or the search goes on in the part
that holds the position, which is smaller by a factor of about
``accuracy / 6``.  A pass returns two values and five counts per position,
whatever the number of rows.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000


def values_at_positions(df: DataFrame, col: str, positions, n: int | None = None,
                        accuracy: int = ACCURACY) -> dict:
    """Map each 1-based position to the value there in ascending order of ``col``."""
    values = df.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    if n is None:
        n = values.count()
    positions = sorted(set(int(p) for p in positions))
    if positions and (positions[0] < 1 or positions[-1] > n):
        raise ValueError(f"positions must lie in 1..{n}")
    v, found = F.col("v"), {}
    # Per open position: the range's exclusive ends, the position within it and its rows.
    ranges = {p: (None, None, p, n) for p in positions}
    while ranges:
        inside = {p: _between(v, lo, hi) for p, (lo, hi, _, _) in ranges.items()}
        ends = values.agg(*[F.percentile_approx(F.when(inside[p], v), _around(r, rows, accuracy), accuracy)
                            .alias(str(p)) for p, (_, _, r, rows) in ranges.items()]).first()
        counts = values.agg(*[F.array(*[F.count_if(inside[p] & part) for part in _parts(v, *ends[str(p)])])
                              .alias(str(p)) for p in ranges]).first()
        still_open = {}
        for p, (lo, hi, r, _) in ranges.items():
            first, last = ends[str(p)]
            parts = [(lo, first), first, (first, last), last, (last, hi)]
            for part, rows in zip(parts, counts[str(p)]):
                if r <= rows:
                    break
                r -= rows
            if isinstance(part, tuple):
                still_open[p] = (*part, r, rows)
            else:
                found[p] = part
        ranges = still_open
    return found


def _between(v, lo, hi):
    """Whether a value lies strictly between two ends; a missing end is open."""
    inside = F.lit(True)
    if lo is not None:
        inside = inside & (v > F.lit(lo))
    if hi is not None:
        inside = inside & (v < F.lit(hi))
    return inside


def _around(position: int, rows: int, accuracy: int) -> list:
    """Quantiles on both sides of a position, wider apart than the approximation's error."""
    slack = 2 * (rows // accuracy)
    return [min(1.0, max(0.0, (position + d - 0.5) / rows)) for d in (-slack, slack)]


def _parts(v, first, last) -> list:
    """The five parts into which two values cut a range."""
    return [v < F.lit(first), v == F.lit(first), (v > F.lit(first)) & (v < F.lit(last)),
            (v == F.lit(last)) & F.lit(first < last), v > F.lit(last)]


def quantile_position(q: float, n: int) -> int:
    """1-based position ceil(q * n), at least 1."""
    return max(1, min(n, math.ceil(q * n - 1e-12)))


def first_rows(df: DataFrame, key: str, tiebreak, n: int) -> DataFrame:
    """The first ``n`` rows in order of (``key``, *tiebreak), exactly.

    The rows are cut at the exact n-th key (found by ``values_at_positions``),
    so no task ever holds n rows; only rows tied on the cutoff key are ordered
    by the tiebreak columns.
    """
    tiebreak = list(tiebreak)
    if n <= 0:
        return df.limit(0)
    total = df.count()
    if n >= total:
        return df
    cutoff = values_at_positions(df, key, [n], total)[n]
    below = df.filter(F.col(key) < F.lit(cutoff))
    need = n - below.count()
    ties = df.filter(F.col(key) == F.lit(cutoff)).orderBy(*tiebreak).limit(need)
    return below.unionByName(ties)


def first_by_hash(df: DataFrame, key: str, tiebreak, n: int, span: int = 1 << 32) -> DataFrame:
    """``first_rows`` for a hash spread evenly over 0 to ``span``, in three passes for any ``n``.

    The n-th key lies near its share of the span.  One pass counts the rows
    below that place and the few keys around it, which gives the exact cutoff.
    Should it lie outside, as with very many rows of one key, the general search finds it.
    """
    total = df.count()
    if n <= 0 or n >= total:
        return df if n > 0 else df.limit(0)
    slack = 8 * math.sqrt(n) + 50
    low, high = (int((n + d) / total * span) for d in (-slack, slack))
    near = F.when(F.col(key) >= F.lit(low), F.col(key)).alias("near")
    counts = df.where(F.col(key) < F.lit(high)).groupBy(near).count().orderBy(F.asc_nulls_first("near")).collect()
    below = 0
    for cutoff, rows in counts:
        if below + rows >= n:
            break
        below += rows
    else:
        cutoff = None
    if cutoff is None:
        return first_rows(df, key, tiebreak, n)
    if below + rows == n:
        return df.where(F.col(key) <= F.lit(cutoff))
    ties = df.where(F.col(key) == F.lit(cutoff)).orderBy(*tiebreak).limit(n - below)
    return df.where(F.col(key) < F.lit(cutoff)).unionByName(ties)
