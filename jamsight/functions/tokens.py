"""Missing-value tokens of the CSV report exports.

A report field holding exactly one of these strings is treated as missing:
they are the default missing-value markers of pandas, which the report
exports use.  The empty string is missing as well.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The pandas default NA tokens, in their natural sorted order.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)


def is_missing_text(c: Column) -> Column:
    """True when a text field is null, empty or exactly a missing-value token."""
    return c.isNull() | (c == F.lit("")) | c.isin(*MISSING_TOKENS)


def present_text(c: Column) -> Column:
    """The text itself, or null when it is missing."""
    from jamsight.functions.expr import let

    return let(c, lambda t: F.when(~is_missing_text(t), t))
