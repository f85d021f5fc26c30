"""Display labels for translated category names.

``garden_tools`` becomes ``Garden Tools``: underscores turn into spaces, then each maximal run of
cased letters (any script) gets a title-case first letter and lower-case rest, the way Python's
``str.title`` works. Digits, apostrophes and other uncased characters start a new word, so
``3d_print`` gives ``3D Print`` and ``men's_wear`` gives ``Men'S Wear``. NULL or empty input gives
``N/A``; whitespace is kept as typed.

Everything stays a JVM expression (no Python UDF), so the label is computed inside whole-stage
codegen. A letter's title-case form may be two letters (``ß`` gives ``Ss``) or one of its own (``ǆ``
gives ``ǅ``), and a Georgian word keeps its letters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A letter is "cased" when it has a lower-case, upper-case or title-case form of its own.
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_RUNS = f"[{_CASED}]+|[^{_CASED}]+"
_STARTS_CASED = f"^[{_CASED}]"

MISSING_LABEL = "N/A"


def _title_run(run: Column) -> Column:
    return F.when(run.rlike(_STARTS_CASED), F.initcap(run)).otherwise(run)


def title_case(text: Column) -> Column:
    """Python-style title case of a string column (NULL stays NULL)."""
    runs = F.regexp_extract_all(text, F.lit(_RUNS), 0)
    return F.when(text.isNotNull(), F.array_join(F.transform(runs, _title_run), ""))


def category_label(english_name: Column, exact: bool = False) -> Column:
    """Readable label of an English category name; never NULL.

    The default is a JVM expression. ``exact=True`` applies Python's ``str.title`` in an Arrow-batched
    pandas UDF instead, for a few rare letters whose forms depend on the Unicode version; it is meant
    for the small translation table, not for order lines.
    """
    if exact:
        # runs on executors; self-contained so that they need not import this package
        def python_title(names):
            return names.map(lambda n: n.replace("_", " ").title(), na_action="ignore")

        titled = F.pandas_udf(python_title, StringType())(english_name)
    else:
        titled = title_case(F.translate(english_name, "_", " "))
    return F.when(
        english_name.isNull() | (english_name == F.lit("")), F.lit(MISSING_LABEL)
    ).otherwise(titled)
