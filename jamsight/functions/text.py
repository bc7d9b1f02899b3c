"""Street-name normalization for finding spelling variants.

Unicode normalization and full case folding have no built-in Spark
expression, so normalization runs as a vectorized (Arrow-batched) pandas
UDF.  Callers apply it to distinct spellings, not to every report.
"""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_street(street: Column) -> Column:
    """NFC form, trimmed, inner white-space runs made one space, fully case-folded.

    White space is Python's (``str.split`` without arguments), applied after
    NFC, since normalization can change which characters are present.
    """
    # Defined inside the factory so that it is shipped to Python workers by
    # value and workers need not import this package.
    normalize = unicodedata.normalize

    def fold(s: pd.Series) -> pd.Series:
        return s.map(lambda v: " ".join(normalize("NFC", v).split()).casefold(),
                     na_action="ignore")

    return F.pandas_udf(fold, "string")(street)
