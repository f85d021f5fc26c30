"""Find keys and references of tables that come without a description."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType

REFERRING = (StringType, IntegerType)  # column types that references are looked for in
FIRST_LOOK = 64  # one in so many combinations of values is compared first


def repeating_sets(df: DataFrame, sets: Sequence[tuple[str, ...]], every: int = 1) -> set[tuple[str, ...]]:
    """Those of the column ``sets`` in which two different rows of ``df`` agree, looked for in one pass.

    Values are compared by fingerprints of 128 bits, so that a row costs the same few bytes however long its
    text is. With ``every`` above 1, only one in so many combinations of values is looked at, with all its
    rows: a set that is found then does repeat, another one still may.
    """
    columns = sorted({c for s in sets for c in s})
    place = {c: i for i, c in enumerate(columns)}
    # NULL has a fingerprint, too. Hashing several columns at once would pass over it.
    one = [F.xxhash64(F.col(f"`{c}`")).alias(f"a{i}") for i, c in enumerate(columns)]
    two = [F.xxhash64(F.lit(1), F.col(f"`{c}`")).alias(f"b{i}") for i, c in enumerate(columns)]
    row = F.xxhash64(*[F.xxhash64(F.col(f"`{c}`")) for c in df.columns]).alias("row")
    prints = df.select(row, *one, *two)

    def entry(number: int, s: tuple[str, ...]) -> Column:
        a, b = (F.xxhash64(*[f"{part}{place[c]}" for c in s]) for part in "ab")
        return F.struct(F.lit(number).alias("set"), a.alias("a"), b.alias("b"))

    entries = prints.select("row", F.explode(F.array(*[entry(i, s) for i, s in enumerate(sets)])).alias("e"))
    if every > 1:
        entries = entries.where(F.pmod("e.a", F.lit(every)) == 0)
    groups = entries.groupBy("e.set", "e.a", "e.b").agg(F.min("row").alias("least"), F.max("row").alias("most"))
    found = groups.where("least <> most").select("set").distinct().collect()  # at most one row per set
    return {sets[r["set"]] for r in found}


def minimal_keys(df: DataFrame) -> list[tuple[str, ...]]:
    """All sets of columns that no two different rows of ``df`` agree in, none containing another.

    Exact repeats of a row count as one row; NULL agrees with NULL and NaN with NaN. The search goes level by
    level, from single columns up, and tries a set only if none of its parts is a key. Most sets repeat often,
    which a small part of their values shows. Only the others are then compared over all their values.
    """
    keys = []
    for size in range(1, len(df.columns) + 1):
        tried = [s for s in combinations(df.columns, size) if not any(set(k) <= set(s) for k in keys)]
        if not tried:
            break
        repeating = repeating_sets(df, tried, FIRST_LOOK)
        left = [s for s in tried if s not in repeating]
        if left:
            repeating = repeating_sets(df, left)
            keys += [s for s in left if s not in repeating]
    return keys


def references(tables: dict[str, DataFrame], least_share: float = 0.8) -> DataFrame:
    """Pairs of columns where at least ``least_share`` of the child's rows hold a value that the parent has too.

    Every text column is compared with every other one, and so are the integer columns. All tables are turned
    into one list of different values with the columns that hold each, so a single pass compares all pairs
    and no column is joined with another. Returns ``child_table, child_column, parent_table, parent_column,
    child_rows, matched_rows, share, parent_unique``; NULL refers to nothing. A parent is unique if no value
    stands on two different rows.
    """
    cells = None
    for name, df in tables.items():
        fields = [f for f in df.schema.fields if isinstance(f.dataType, REFERRING)]
        if fields:
            rows = df.groupBy(*[f"`{c}`" for c in df.columns]).agg(F.count("*").alias("__rows"))
            part = rows.select("__rows", F.explode(F.array(*[_cell(name, f.name, f.dataType) for f in fields])).alias("c"))
            part = part.where("c.value is not null").select("c.*", "__rows")
            cells = part if cells is None else cells.unionByName(part)
    holds = cells.groupBy("kind", "value", "table", "column").agg(F.sum("__rows").alias("rows"), F.count("*").alias("different"))
    # At most one entry per column.
    held = holds.groupBy("kind", "value").agg(F.collect_list(F.struct("table", "column", "rows", "different")).alias("columns"))
    child = held.select(F.explode("columns").alias("child"), "columns")
    pairs = child.select("child", F.explode("columns").alias("parent"))
    # A column's pair with itself counts its rows and tells whether its values are unique.
    counts = pairs.groupBy(
        F.col("child.table").alias("child_table"), F.col("child.column").alias("child_column"),
        F.col("parent.table").alias("parent_table"), F.col("parent.column").alias("parent_column"),
    ).agg(F.sum("child.rows").alias("matched_rows"), F.max("parent.different").alias("most"))
    own = counts.where("child_table = parent_table and child_column = parent_column")
    total = own.select("child_table", "child_column", F.col("matched_rows").alias("child_rows"))
    unique = own.select("parent_table", "parent_column", (F.col("most") == 1).alias("parent_unique"))
    found = counts.where("child_table <> parent_table or child_column <> parent_column")
    found = found.join(total, ["child_table", "child_column"]).join(unique, ["parent_table", "parent_column"])
    return found.withColumn("share", F.col("matched_rows") / F.col("child_rows")).where(F.col("share") >= least_share).select(
        "child_table", "child_column", "parent_table", "parent_column", "child_rows", "matched_rows", "share", "parent_unique"
    )


def _cell(table: str, column: str, kind: DataType) -> Column:
    return F.struct(
        F.lit(kind.simpleString()).alias("kind"), F.col(f"`{column}`").cast("string").alias("value"),
        F.lit(table).alias("table"), F.lit(column).alias("column"),
    )
