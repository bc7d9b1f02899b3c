"""Grid cells and spatial buckets.

A point is snapped to a square grid cell by dividing each coordinate by the
grid size and truncating toward zero (so cell 0 is twice as wide).  A cell is
then keyed into one of ``n`` buckets by the absolute value of the 64-bit
CPython hash of the integer pair ``(cell_x, cell_y)``, modulo ``n``; this is
the key the live rerouting job partitions its stream by, so it must be
reproduced bit for bit.

CPython's tuple hash (3.8 and later) is an xxHash-style mix over the hashes
of the items.  All arithmetic wraps to signed 64 bits; Spark's ANSI mode
would raise on long overflow, so products are formed in ``decimal(38,0)``
(two 19-digit operands always fit) and wrapped back explicitly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_GRID = 0.02
DEFAULT_BUCKETS = 3

# Constants of CPython's tuple hash, as signed 64-bit integers:
# the initial accumulator (XXPRIME_5), the two lane multipliers
# (XXPRIME_2, XXPRIME_1), the rotation, the final addend for a 2-tuple
# (2 ^ XXPRIME_5 ^ 3527539) and the value that replaces a result of -1.
TUPLE_HASH_SEED = 2870177450012600261
TUPLE_HASH_PRIME_2 = -4417276706812531889
TUPLE_HASH_PRIME_1 = -7046029288634856825
TUPLE_HASH_ROTATE = 31
TUPLE_HASH_PAIR_ADDEND = 2870177450013471924
TUPLE_HASH_MINUS_ONE = 1546275796
# Integers hash modulo the Mersenne prime 2**61 - 1.
INT_HASH_MODULUS = (1 << 61) - 1

_DEC = "decimal(38,0)"


def _dec(value: int) -> Column:
    """An integer literal as decimal(38,0), passed as text to keep it exact."""
    return F.lit(str(value)).cast(_DEC)


def grid_cell(coord: Column, grid_size: float = DEFAULT_GRID) -> Column:
    """Cell index of a coordinate: ``coord / grid_size`` truncated toward zero.

    Both operands are doubles.  A quotient outside the long range gives null.
    """
    return (coord.cast("double") / F.lit(float(grid_size))).try_cast("long")


def _wrap64(d: Column) -> Column:
    """Wrap a decimal integer into the signed 64-bit range, as a long."""
    return (F.pmod(d + _dec(1 << 63), _dec(1 << 64)) - _dec(1 << 63)).cast("long")


def _rotl64(x: Column, r: int) -> Column:
    return F.shiftleft(x, r).bitwiseOR(F.shiftrightunsigned(x, 64 - r))


def int_hash(v: Column) -> Column:
    """CPython ``hash(int)`` for a long: sign * (|v| mod 2**61-1), -1 -> -2."""
    m = _dec(INT_HASH_MODULUS)
    vd = v.cast(_DEC)
    reduced = F.when(vd >= 0, F.pmod(vd, m)).otherwise(-F.pmod(-vd, m)).cast("long")
    return F.when(reduced == -1, F.lit(-2).cast("long")).otherwise(reduced)


def pair_hash(x: Column, y: Column) -> Column:
    """CPython ``hash((x, y))`` for two longs, as a signed 64-bit long."""
    acc = F.lit(TUPLE_HASH_SEED).cast("long")
    h = None
    for i, v in enumerate((x, y)):
        # acc + lane * prime fits in 38 digits (|product| < 2**126), so one wrap suffices.
        mixed = (acc.cast(_DEC)
                 + int_hash(v).cast("decimal(19,0)") * F.lit(TUPLE_HASH_PRIME_2).cast("decimal(19,0)"))
        acc = _rotl64(_wrap64(mixed), TUPLE_HASH_ROTATE)
        product = acc.cast("decimal(19,0)") * F.lit(TUPLE_HASH_PRIME_1).cast("decimal(19,0)")
        if i == 0:
            acc = _wrap64(product)
        else:
            # The last product and the final addend share one wrap as well.
            h = _wrap64(product + _dec(TUPLE_HASH_PAIR_ADDEND))
    return F.when(h == -1, F.lit(TUPLE_HASH_MINUS_ONE).cast("long")).otherwise(h)


def cell_bucket(cell_x: Column, cell_y: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket of a cell: ``abs(hash((cell_x, cell_y)) rem buckets)`` as an int."""
    return F.abs(pair_hash(cell_x, cell_y) % F.lit(buckets)).cast("int")


def point_bucket(lat: Column, lng: Column, grid_size: float = DEFAULT_GRID,
                 buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket of a point, through its grid cell."""
    return cell_bucket(grid_cell(lat, grid_size), grid_cell(lng, grid_size), buckets)
