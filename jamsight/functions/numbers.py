"""Number parsing and finiteness checks, all as native Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jamsight.functions.expr import let

# A finite decimal number as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
_INF = float("inf")


def is_finite(c: Column) -> Column:
    """True for a double that is neither null, NaN nor infinite (NaN sorts above infinity)."""
    return F.coalesce(F.abs(c) < F.lit(_INF), F.lit(False))


def finite_or_null(c: Column) -> Column:
    """The double when it is finite, else null."""
    return let(c, lambda x: F.when(is_finite(x), x))


def trim_space(c: Column) -> Column:
    """Strip leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def text_to_double(c: Column, trim: bool = True) -> Column:
    """Text parsed as a finite decimal number, else null."""
    return let(trim_space(c) if trim else c,
               lambda t: finite_or_null(F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))))


def variant_to_double(v: Column) -> Column:
    """A JSON number, or a string holding a decimal number, as a finite double.

    Booleans, objects, arrays, null and non-finite values (NaN, Infinity)
    give null.  Written without lambdas so that it stays in generated code;
    its repeated parts are shallow and are computed once per row by
    common-subexpression elimination.
    """
    t = F.schema_of_variant(v)
    is_number = t.isin(*_NUMERIC_VARIANT_TYPES) | t.startswith("DECIMAL")
    num = F.try_variant_get(v, "$", "double")
    text = trim_space(F.try_variant_get(v, "$", "string"))
    parsed = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return (F.when(is_number & is_finite(num), num)
            .when((t == "STRING") & is_finite(parsed), parsed))
