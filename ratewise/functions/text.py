"""Text folding for display names: accent-free copies and match keys.

Spark has no Unicode normalization function, so the canonical decomposition
runs in a vectorized pandas UDF (Arrow batches, no per-row JVM round trip).
Trimming and lower-casing stay built-in expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space removed at both ends of a match key: Unicode white space plus the
# information separators U+001C..U+001F, the set Python's str.strip() removes.
OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _fold(value: str | None) -> str:
    if value is None:
        return ""
    decomposed = unicodedata.normalize("NFD", value)
    return "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")


@F.pandas_udf(T.StringType())
def fold_accents(values: pd.Series) -> pd.Series:
    """Canonical decomposition (NFD) with nonspacing marks (Mn) removed; NULL gives ''.

    Letters without a canonical decomposition stay as they are ('ß', 'ø', 'ﬁ').
    Distinct values are folded once per batch, since names repeat heavily.
    """
    uniques = pd.unique(values)
    folded = {v: _fold(None if v is None or (isinstance(v, float) and pd.isna(v)) else v)
              for v in uniques}
    return values.map(folded).astype(object)


def strip_outer_space(c: Column) -> Column:
    """Leading and trailing white space (tabs, Unicode blanks, U+001C..U+001F) removed."""
    return F.regexp_replace(c, OUTER_SPACE, "")


def match_key(c: Column) -> Column:
    """Accents folded, outer white space removed, lower case; NULL gives ''."""
    return F.lower(strip_outer_space(fold_accents(c)))
