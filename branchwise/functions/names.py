"""Name keys for matching names the way the warehouse collation compares them.

Two names match when they are equal after canonical decomposition with
combining marks removed, full Unicode case folding, and removal of trailing
spaces: 'Café ' matches 'CAFE' and Arabic names match with or without vowel
marks.  The key is computed once per dimension row (a catalogue or supplier
list, never per sale) with an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fold_function():
    # Defined inside a function so that Spark ships it to executors by value:
    # executors then need only the standard library, whether or not this
    # package is installed there.
    def fold(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text)
        stripped = "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")
        folded = unicodedata.normalize("NFD", stripped.casefold())
        folded = "".join(ch for ch in folded if unicodedata.category(ch) != "Mn")
        return folded.rstrip(" ")

    return fold


fold_name = _fold_function()
"""The comparison form of one name."""


def _build_udf(fold):
    def keys(names):
        return names.map(fold, na_action="ignore")

    return F.pandas_udf(keys, T.StringType())


_name_key_udf = _build_udf(fold_name)


def name_key(column: Column | str) -> Column:
    """Column expression giving the comparison form of a name (NULL stays NULL)."""
    col = F.col(column) if isinstance(column, str) else column
    return _name_key_udf(col)
