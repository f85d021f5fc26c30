"""Typed CSV sources bound by header name.

CSV exports are read as text first, with the column names their header gives, then every
declared column is cast to its declared type in Spark. Binding by name means a reordered or
widened export still lands in the right columns; a declared column missing from the header
fails the read. Nothing is inferred. Cells that do not parse become NULL and are counted as
bad cells instead of failing the job.

Standard CSV is assumed: fields quoted with double quotes, quotes doubled inside a field, an
unquoted empty field read as NULL and a quoted empty field as the empty string.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starmart.sources.tables import SOURCE_SCHEMAS


# Spark's CSV parser hands back this marker for an unquoted empty field, and it is then read as
# NULL; a quoted empty field stays the empty string. (A cell holding exactly U+0000 would also
# read as NULL.)
_UNQUOTED_EMPTY = "\u0000"


BAD_CELLS = "__bad_cells"
HEADERS_AT_ONCE = 8


@dataclass
class TypedCsv:
    """A CSV table read with declared types; ``checked`` adds the row's count of bad cells."""

    checked: DataFrame

    @property
    def table(self) -> DataFrame:
        return self.checked.drop(BAD_CELLS)


def csv_reader(spark: SparkSession, multiline: bool = True):
    """DataFrameReader for standard CSV with a header line, every column read as text."""
    return (
        spark.read.format("csv")
        .option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .option("nullValue", _UNQUOTED_EMPTY)
    )


def _require_columns(raw: DataFrame, schema: StructType, table: str) -> None:
    missing = [f.name for f in schema.fields if f.name not in set(raw.columns)]
    if missing:
        raise ValueError(f"{table}: declared columns missing from the CSV header: {missing}")


def type_columns(raw: DataFrame, schema: StructType, table: str = "table") -> TypedCsv:
    """Cast text columns to ``schema`` by name; count cells that are present but do not parse."""
    _require_columns(raw, schema, table)
    typed, bad = [], []
    for f in schema.fields:
        text = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            typed.append(text.alias(f.name))
            continue
        value = text.try_cast(f.dataType)
        typed.append(value.alias(f.name))
        bad.append(F.when(text.isNotNull() & value.isNull(), 1).otherwise(0))
    bad_cells = sum(bad[1:], bad[0]) if bad else F.lit(0)
    return TypedCsv(raw.select(*typed, bad_cells.alias(BAD_CELLS)))


def load_by_header(spark: SparkSession, path: str, schema: StructType, table: str, multiline: bool = True) -> DataFrame:
    """Text columns of ``schema`` from all files at ``path``, each file bound by its own header.

    Files that share a header are read together. Only the first line of each file is read to find its header,
    so files may be of any size.
    """
    files = csv_reader(spark, multiline).load(path).inputFiles()
    if len(files) < 2:
        return csv_reader(spark, multiline).load(path)
    names = [f.name for f in schema.fields]
    headers: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        found = pool.map(lambda file: tuple(csv_reader(spark, multiline).load(file).columns), files)
        for file, header in zip(files, found):
            if header:
                headers.setdefault(header, []).append(file)
    parts = [csv_reader(spark, multiline).load(paths) for _, paths in sorted(headers.items())]
    for part in parts:
        _require_columns(part, schema, table)
    texts = [part.select(*[F.col(f"`{n}`") for n in names]) for part in parts]
    return reduce(DataFrame.unionAll, texts) if texts else csv_reader(spark, multiline).load(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, table: str = "table", multiline: bool = True,
    bind: str = "name",
) -> DataFrame:
    """Read a headered CSV file or folder with declared column types.

    Quoted values may hold line breaks. If yours never do, ``multiline=False`` lets Spark split large files.

    ``bind="name"`` (the default) binds columns by header name and fails on a missing one.
    ``bind="position"`` keeps Spark's plain behaviour for files whose header cannot be trusted:
    the i-th field goes to the i-th declared column whatever the header says.
    """
    if bind == "position":
        return csv_reader(spark, multiline).schema(schema).load(path)
    if bind != "name":
        raise ValueError(f"bind must be 'name' or 'position', not {bind!r}")
    return type_columns(load_by_header(spark, path, schema, table, multiline), schema, table).table


def load_csv_sources(
    spark: SparkSession, paths: dict[str, str], schemas: dict[str, StructType] = SOURCE_SCHEMAS,
    multiline: bool = True,
) -> dict[str, DataFrame]:
    """Lazily declare a typed CSV scan for each named source at its own path."""
    return {name: read_csv(spark, path, schemas[name], name, multiline) for name, path in paths.items()}


def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    """True when ``a`` and ``b`` hold the same rows with the same multiplicities.

    Rows of ``a`` weigh +1 and rows of ``b`` -1; grouping by every column (NULL equals NULL, NaN
    equals NaN) and looking for a non-zero total needs a single shuffle.
    """
    cols = a.columns
    weighed = a.select(*cols, F.lit(1).alias("__w")).unionByName(b.select(*cols, F.lit(-1).alias("__w")))
    return weighed.groupBy(*cols).agg(F.sum("__w").alias("__d")).where(F.col("__d") != 0).isEmpty()


def csv_load_report(
    spark: SparkSession, csv_root: str, expected: dict[str, DataFrame] | None = None,
    schemas: dict[str, StructType] = SOURCE_SCHEMAS, multiline: bool = True,
) -> DataFrame:
    """Read ``<csv_root>/<table>/`` for each table; report rows read, bad cells and, when
    ``expected`` tables are given, whether the rows read equal them as a multiset.

    The multiset test is one distributed aggregation (see ``same_multiset``).
    """
    rows = []
    for name, schema in schemas.items():
        raw = load_by_header(spark, f"{csv_root.rstrip('/')}/{name}", schema, name, multiline)
        typed = type_columns(raw, schema, name)
        counts = typed.checked.agg(
            F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(BAD_CELLS), F.lit(0)).alias("bad")
        ).first()
        matches = None
        if expected is not None:
            ref = expected[name].select(*[f.name for f in schema.fields])
            matches = same_multiset(typed.table, ref)
        rows.append((name, int(counts["n"]), int(counts["bad"]), matches))
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, bad_cells bigint, matches boolean"
    )
