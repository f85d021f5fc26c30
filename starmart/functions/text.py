"""Text normalization helpers.

``city_normal_form`` folds the ways one city gets typed - padding, doubled spaces, accents,
case - into one key: trim, collapse inner whitespace runs to one space, decompose letters and
drop combining marks, lower-case. Spark has no Unicode decomposition function, so this one step
is an Arrow-batched pandas UDF; callers apply it to distinct spellings, not to every row. The
worker function is self-contained, so executors do not need this package installed.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normal_city(text: str | None) -> str | None:
    """Normal form of one city text (None stays None)."""
    if text is None:
        return None
    collapsed = " ".join(text.split())
    decomposed = unicodedata.normalize("NFD", collapsed)
    stripped = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    return stripped.lower()


def city_normal_form(text: Column) -> Column:
    """Column expression applying ``normal_city`` in Arrow batches."""

    def normalize(texts):
        import unicodedata as ud

        def one(t):
            d = ud.normalize("NFD", " ".join(t.split()))
            return "".join(ch for ch in d if not ud.category(ch).startswith("M")).lower()

        return texts.map(one, na_action="ignore")

    return F.pandas_udf(normalize, StringType())(text)
