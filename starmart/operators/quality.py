"""Data-quality checks on the raw sources.

Each check returns its violating rows as a DataFrame, so callers can both count them and keep
them as a side output:

* ``duplicate_keys`` - key values on more than one row (keys with a NULL part are left out)
* ``null_keys``      - rows with a NULL in any key column
* ``orphans``        - child rows whose non-NULL key has no parent row
* ``unaccepted``     - non-NULL values outside an accepted list (exact, case-sensitive)

Orphans use an anti join against the distinct parent keys, which Spark can broadcast when the
parent is small and otherwise shuffles once; NULL child keys are removed first because they can
never match and are not orphans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order statuses accepted by the source configuration.
ACCEPTED_ORDER_STATUSES = (
    "delivered", "shipped", "canceled", "invoiced", "processing", "unavailable", "approved", "created",
)


def _all_present(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def duplicate_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values occurring on two or more rows, with their ``occurrences``."""
    return (
        df.where(_all_present(cols))
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def null_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any of ``cols``."""
    return df.where(_any_null(cols))


def orphans(
    child: DataFrame, parent: DataFrame, child_cols: Sequence[str], parent_cols: Sequence[str] | None = None
) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row (exact comparison)."""
    parent_cols = list(parent_cols or child_cols)
    keys = parent.select(*[F.col(p).alias(f"__parent_{i}") for i, p in enumerate(parent_cols)]).distinct()
    cond = None
    for i, c in enumerate(child_cols):
        term = child[c] == keys[f"__parent_{i}"]
        cond = term if cond is None else cond & term
    return child.where(_all_present(child_cols)).join(keys, cond, "left_anti")


def unaccepted(df: DataFrame, col: str, accepted: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL ``col`` is not exactly one of ``accepted``."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(accepted)))


@dataclass(frozen=True)
class Check:
    """One quality check: its violating rows and how violations are counted."""

    table_name: str
    check_name: str
    columns: tuple[str, ...]
    violations: DataFrame

    @property
    def column_names(self) -> str:
        return ",".join(self.columns)
