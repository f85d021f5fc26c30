"""Draw documents so that the corpus comes to resemble a target collection.

Features are words and pairs of neighbouring words, hashed into buckets. A bucket's gain is the logarithm
of its share in the target over its share in the corpus; a document's weight is the mean gain of its
features. Adding Gumbel noise to the weights and taking the highest scores draws documents without
replacement, in proportion to how typical of the target they are.

Counts are kept in bit slices: plane i of a document has one bit per bucket, the bucket's count's bit i.
The gains are sliced the same way, with a negative plane for their sign. The sum over a document's features
is then exact and takes no arithmetic per feature: each pair of planes is ANDed, its bits are counted, and
the count is worth a power of two.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import stored, stored_map
from starmart.operators.keys import add_surrogate_key

BUCKETS = 10_000
WIDTH = -(-BUCKETS // 64) * 64  # bits of a plane, in whole machine words
# ASCII letters in lower case, digits, and all bytes of characters beyond ASCII.
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
PART = 1 << 20  # bytes of a text that are taken apart at a time


def bucket_counts(text: str) -> tuple[int, np.ndarray]:
    """Words of ``text``, and how many of its features fall into each bucket."""
    data = text.encode().lower()  # bytes know ASCII letters only
    counts, words, start, before = np.zeros(WIDTH, np.int64), 0, 0, None
    while start < len(data):
        gap = GAP.search(data, start + PART)
        end = gap.start() if gap else len(data)
        part = WORDS.findall(data, start, end)
        if part:
            single = [zlib.crc32(word) for word in part]
            heads = single[:-1] if before is None else [before, *single[:-1]]
            pairs = [zlib.crc32(b" " + word, head) for head, word in zip(heads, part[len(part) - len(heads) :])]
            counts += np.bincount(np.array(single + pairs, np.int64) % BUCKETS, minlength=WIDTH)
            words, before = words + len(part), single[-1]
        start = end
    return words, counts


def planes(numbers: np.ndarray, bits: int) -> np.ndarray:
    """Bit slices of ``numbers``, lowest first: ``bits`` rows of machine words."""
    sliced = (numbers >> np.arange(bits)[:, None]) & 1
    return np.packbits(sliced.astype(np.uint8), axis=1).view(np.uint64)


def sliced_sum(counts: np.ndarray, gains: np.ndarray) -> int:
    """The sum of count times gain over all buckets. The last plane of ``gains`` is the negative one."""
    common = np.bitwise_count(counts[:, None, :] & gains[None, :, :]).sum(axis=2, dtype=np.int64)
    worth = 1 << np.arange(len(gains), dtype=np.int64)
    worth[-1] *= -1
    return int((1 << np.arange(len(counts), dtype=np.int64)) @ common @ worth)


def sliced_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_features, planes`` of each document, stored."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words, counts = bucket_counts(text or "")
                rows.append((doc_id, words, int(counts.sum()), planes(counts, int(counts.max()).bit_length()).tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_features", "planes"])

    schema = "doc_id long, n_words long, n_features long, planes binary"
    return stored_map(docs.select("doc_id", "text"), count, schema, "resampling_planes")


def bucket_totals(sliced: DataFrame) -> DataFrame:
    """``bucket, n`` over all documents; each task sends one row per bucket."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(WIDTH, np.int64)
        for batch in batches:
            for data in batch["planes"]:
                for i, plane in enumerate(np.frombuffer(data, np.uint8).reshape(-1, WIDTH // 8)):
                    total += np.unpackbits(plane).astype(np.int64) << i
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total[:BUCKETS]})

    return sliced.select("planes").mapInPandas(add, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame) -> np.ndarray:
    """Each bucket's gain in thousandths, from the totals of both sides. One number per bucket reaches the driver."""
    count = lambda table, name: table.select("bucket", F.col("n").alias(name))
    both = stored(count(corpus, "s").join(count(target, "t"), "bucket", "full").fillna(0, ["s", "t"]), "resampling_totals")
    s_all, t_all = both.agg(F.sum("s"), F.sum("t")).first()
    ratio = (F.col("t") + 1.0) * ((s_all or 0) + BUCKETS) / ((F.col("s") + 1.0) * ((t_all or 0) + BUCKETS))
    gains = np.zeros(WIDTH, np.int64)
    for row in both.select("bucket", F.floor(1000 * F.log(ratio)).alias("gain")).collect():
        gains[row["bucket"]] = row["gain"]
    return gains


def gumbel_noise(seed: int) -> Column:
    """Noise in thousandths that depends on ``seed`` and ``doc_id`` alone."""
    key = F.concat_ws(":", F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """``doc_id, n_features, weight, score, rank``, one row per row of ``docs``; ``rank`` is null if not drawn.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other columns are ignored. Of the
    documents with ``least_words`` words or more, ``percent`` percent (rounded down) are drawn, the highest
    scores first, ties by smaller ``doc_id``. A null text has no features, and without features the weight
    is 0. An empty target prefers what is rare in the corpus. Rows that repeat a ``doc_id`` are documents of
    their own with equal noise.
    """
    sliced = sliced_documents(docs)
    wanted = sliced_documents(target.select(F.lit(0).cast("long").alias("doc_id"), "text"))
    gains = bucket_gains(bucket_totals(sliced), bucket_totals(wanted))
    gain_planes = planes(gains, int(np.abs(gains).max()).bit_length() + 1)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = [sliced_sum(np.frombuffer(p, np.uint64).reshape(-1, WIDTH // 64), gain_planes) for p in batch["planes"]]
            weight = np.array(sums, np.int64) // np.maximum(batch["n_features"].to_numpy(np.int64), 1)
            yield batch.drop(columns="planes").assign(weight=weight)

    schema = "doc_id long, n_words long, n_features long, weight long"
    weighed = sliced.mapInPandas(weigh, schema).withColumn("score", F.col("weight") + gumbel_noise(seed))
    short = F.col("n_words") < least_words
    ordered = add_surrogate_key(weighed, "place", [short, -F.col("score"), "doc_id"])
    drawn = percent * ordered.where(~short).count() // 100
    rank = F.when(~short & (F.col("place") <= drawn), F.col("place"))
    return ordered.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def resampled_documents(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """The documents that ``resample`` draws, all columns unchanged. Rows that share a ``doc_id`` stay together."""
    drawn = resample(docs, target, percent, seed=seed).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi")
