"""Exact duplicates through an extendible-hash index on shared files.

Every text has a key, the leading bits of its SHA-256. The directory tells in which bucket of the index a key
belongs: buckets hold the texts that share a prefix of key bits, an overfull bucket splits on one more bit, and
the directory doubles when the longest prefix grows. Rows go to their bucket by the directory and are compared
there, byte by byte, so texts whose keys collide stay apart. Tasks drop repeats among their own rows before they
send any, so a text that fills a third of the table leaves every task as one row.

Buckets are key ranges. The tasks that own them write them side by side as sorted Parquet files in the shared
checkpoint folder, one entry for each different text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import stored
from starmart.operators.joins import broadcast_if_small

KEY_BITS = 60  # fifteen hexadecimal digits of the digest
HOT = 1000


def split_buckets(entries: DataFrame, capacity: int) -> DataFrame:
    """Directory of the index: for each ``slot`` the bucket it points to, and the slots' depth.

    ``entries`` has a ``key`` of ``KEY_BITS`` bits. The directory has 2^depth slots; a bucket is
    named by its prefix length and prefix, and holds ``capacity`` entries at most unless even the
    deepest split, four bits beyond an even spread, leaves more.
    """
    rows = entries.count()
    depth = min(KEY_BITS, max(0, math.ceil(math.log2(max(1, rows) / capacity))) + 4)
    slots = entries.groupBy(F.shiftright("key", KEY_BITS - depth).alias("slot")).agg(F.count("*").alias("n"))
    prefix = F.expr(f"shiftright(slot, {depth} - bits)")
    levels = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("bits"))
    levels = levels.withColumn("prefix", prefix)
    fits = levels.groupBy("bits", "prefix").agg(F.sum("n").alias("held")).where(
        (F.col("held") <= capacity) | (F.col("bits") == depth)
    )
    chosen = F.min(F.struct("bits", "prefix")).alias("bucket")
    directory = levels.join(fits, ["bits", "prefix"]).groupBy("slot").agg(chosen)
    return directory.withColumn("depth", F.lit(depth))


def _digested(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, its ``text_sha256`` and its ``key``; a null text counts as empty."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_sha256", F.sha2("text", 256))
    return rows.withColumn("key", F.conv(F.substring("text_sha256", 1, KEY_BITS // 4), 16, 10).cast("long"))


def build_index(docs: DataFrame, capacity: int = 100_000) -> DataFrame:
    """One entry per different text: ``text_sha256``, ``key``, ``bucket``, ``keep_id``, ``group_size``.

    A null text counts as empty. ``keep_id`` is the largest ``doc_id`` with that text.
    """
    rows = _digested(docs)
    directory = stored(split_buckets(stored(rows.select("key").distinct(), "exact_dedup_keys"), capacity), "exact_dedup_directory")
    depth, buckets = directory.agg(F.max("depth"), F.count_distinct("bucket")).first()
    slot = F.shiftright("key", KEY_BITS - (depth or 0))
    owned = rows.withColumn("slot", slot).join(broadcast_if_small(directory.select("slot", "bucket")), "slot")
    entries = owned.groupBy("bucket", "key", "text_sha256", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return stored(entries.drop("text").repartitionByRange(max(1, buckets), "key").sortWithinPartitions("key"), "exact_dedup_index")


def exact_duplicates(docs: DataFrame, capacity: int = 100_000) -> DataFrame:
    """Each document's place among the documents with its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per row of ``docs``, which
    needs ``doc_id`` and ``text``; other columns are ignored. Texts are equal when identical, null
    counting as empty; the largest ``doc_id`` of a group is kept. Rows that repeat a ``doc_id`` count
    separately in ``group_size`` and share one verdict. An empty table gives an empty result.
    """
    index = build_index(docs, capacity).select("text_sha256", "keep_id", "group_size")
    rows = _digested(docs).select("doc_id", "text_sha256")
    # At most HOT texts can fill more than that part of all rows. Their rows stay where they are.
    total = index.agg(F.sum("group_size")).first()[0] or 0
    hot = F.broadcast(index.where(F.col("group_size") > total / HOT))
    found = rows.join(hot, "text_sha256").unionByName(rows.join(hot, "text_sha256", "left_anti").join(index, "text_sha256"))
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, all its columns unchanged.

    The row with the largest ``doc_id`` stays, one without an id only if none has one. Of rows that repeat
    both text and ``doc_id`` any one stays.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    groups = exact_duplicates(docs).where("group_size > 1").groupBy("text_sha256", "doc_id", "kept")
    repeated = stored(groups.agg(F.count("*").alias("rows")), "exact_dedup_repeated")

    def same(other: str) -> Column:
        return F.expr(f"__digest = {other}.text_sha256 and docs.doc_id <=> {other}.doc_id")

    left = docs.withColumn("__digest", digest).alias("docs")
    left = left.join(repeated.where("not kept").alias("gone"), same("gone"), "left_anti").alias("docs")
    again = repeated.where("kept and rows > 1").alias("again")
    if not again.isEmpty():
        once = left.join(again, same("again"), "left_semi").dropDuplicates(["__digest"])
        left = left.join(again, same("again"), "left_anti").unionAll(once)
    return left.drop("__digest")
