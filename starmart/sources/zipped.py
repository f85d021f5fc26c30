"""Zipped CSV sources: many zip archives of CSV members turned into one typed table.

Archives are read with Spark's ``binaryFile`` source, one archive per row. A first step only cuts each
archive into its members whose names match a pattern, still compressed, which takes little time. The
members are then spread over all tasks, so that one archive with many members is read by many of them.
There each is unpacked, streamed through Python's CSV reader and emitted in bounded Arrow batches of
text; all typing happens afterwards in Spark, by header name, as for plain CSV. An archive is held in
memory whole while it is cut and must stay well under 2 GB.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.sources.csv import type_columns

_BATCH_ROWS = 10_000


def read_zipped_csv(
    spark: SparkSession, path: str, member_glob: str, schema: StructType, table: str = "table"
) -> DataFrame:
    """One typed table from every CSV member named like ``member_glob`` in the archives at ``path``."""
    columns = [f.name for f in schema.fields]
    text_schema = StructType([StructField(c, StringType()) for c in columns])
    arrow_schema = pa.schema([pa.field(c, pa.string()) for c in columns])
    member_schema = pa.schema([("name", pa.string()), ("data", pa.binary())])
    batch_rows = _BATCH_ROWS

    # Both functions run on executors; self-contained (imports inside) so they need not install this package.
    def cut_archives(batches):
        import fnmatch as fn
        import gzip
        import io as io_mod
        import struct
        import zipfile as zf

        import pyarrow as pa_mod

        for arrow_batch in batches:
            for content in arrow_batch.column("content").to_pylist():
                with zf.ZipFile(io_mod.BytesIO(content)) as archive:
                    for info in archive.infolist():
                        if info.is_dir() or not fn.fnmatchcase(info.filename.rsplit("/", 1)[-1], member_glob):
                            continue
                        if info.compress_type == zf.ZIP_DEFLATED and not info.flag_bits & 1:
                            # The member's data becomes a gzip file by a header before it and a checksum after it.
                            name, extra = struct.unpack_from("<HH", content, info.header_offset + 26)
                            start = info.header_offset + 30 + name + extra
                            sums = struct.pack("<LL", info.CRC, info.file_size & 0xFFFFFFFF)
                            data = b"\x1f\x8b\x08" + bytes(7) + content[start : start + info.compress_size] + sums
                        else:
                            data = gzip.compress(archive.read(info), 1)
                        yield pa_mod.RecordBatch.from_pydict({"name": [info.filename], "data": [data]}, schema=member_schema)

    def read_members(batches):
        import csv as csv_mod
        import gzip
        import io as io_mod

        import pyarrow as pa_mod

        def member_rows(name, data):
            with gzip.open(io_mod.BytesIO(data), "rt", encoding="utf-8", newline="") as text:
                reader = csv_mod.reader(text, quoting=csv_mod.QUOTE_NOTNULL)
                header = next(reader, None)
                if header is None:
                    return
                missing = [c for c in columns if c not in header]
                if missing:
                    raise ValueError(f"{name}: declared columns missing from header: {missing}")
                idx = [header.index(c) for c in columns]
                batch = []
                for record in reader:
                    if not record:
                        continue
                    batch.append([record[i] if i < len(record) else None for i in idx])
                    if len(batch) >= batch_rows:
                        yield batch
                        batch = []
                if batch:
                    yield batch

        for arrow_batch in batches:
            for name, data in zip(arrow_batch.column("name"), arrow_batch.column("data")):
                for rows in member_rows(name.as_py(), data.as_py()):
                    cols = list(zip(*rows))
                    yield pa_mod.RecordBatch.from_arrays(
                        [pa_mod.array(c, pa_mod.string()) for c in cols], schema=arrow_schema
                    )

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path).select("content")
    members = archives.mapInArrow(cut_archives, "name string, data binary").repartition(F.xxhash64("name", "data"))
    text = members.mapInArrow(read_members, text_schema)
    return type_columns(text, schema, table).table
