"""Pack documents into sequences of a fixed number of tokens.

Documents are turned into token ids and only those longer than a sequence are cut. Pieces then go
into sequences by best fit, in bulk-synchronous rounds over sizes. A round takes the longest pieces
that are still without a place and sweeps the open sequences by gap, from the smallest gap that they
fit: all sequences with that gap take one piece each. If more pieces want a gap than there are
sequences with it, the pieces of lowest rank get them and the others go on to the next larger gap.
Gaps are updated and the next round begins; pieces that fit no gap open new sequences.

Pieces of one length are interchangeable until the end. So the rounds run on counts by size, at most
one for each length up to a sequence's, whatever the number of documents, and record their matches
as ranges of ranks. Ranking the pieces and looking up each piece's range are Spark jobs.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import running_start, stored_map

# How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# Runs of white space that are too long for the matcher of SPLIT, which goes back through them step by step.
BLANKS = re.compile("[\\t-\\r\x20\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")


def load_tokenizer(ranks: bytes) -> Callable[[str], np.ndarray]:
    """A function from text to token ids, with the merge ranks in ``ranks``, a .tiktoken file's content."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}

    def encoding(split: str):
        return tiktoken.Encoding("documents", pat_str=split, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})

    words, blanks = encoding(SPLIT), encoding(r"\s+")

    def encode(text: str) -> np.ndarray:
        parts, last = [], 0
        for run in BLANKS.finditer(text):
            # SPLIT leaves the last blank before a word to that word.
            end = run.end() - (run.end() < len(text))
            parts.append(words.encode_to_numpy(text[last : run.start()], allowed_special="all"))
            parts.append(blanks.encode_to_numpy(text[run.start() : end]))
            last = end
        return np.concatenate([*parts, words.encode_to_numpy(text[last:], allowed_special="all")])

    return encode


def tokenized_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = False
) -> DataFrame:
    """Token pieces of at most ``capacity`` ids: ``doc_id, piece, start, length, ids_crc32``.

    ``tokenizer`` is the path of a .tiktoken file. Each document's ids end with ``end_id``; a null text
    is empty. A longer document is cut into full pieces, the first one shorter. ``with_ids`` adds the
    ids themselves. Rows that repeat a ``doc_id`` are further documents.
    """
    with open(tokenizer, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load_tokenizer(ranks.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text or ""), end_id).astype("<u4")
                start, piece = 0, 0
                while start < len(ids):
                    part = ids[start : start + ((len(ids) - start) % capacity or capacity)]
                    row = (doc_id, piece, start, len(part), zlib.crc32(part.tobytes()))
                    rows.append((*row, part.astype("int32")) if with_ids else row)
                    start, piece = start + len(part), piece + 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
            yield pd.DataFrame(rows, columns=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return stored_map(docs.select("doc_id", "text"), cut, schema, "packing_pieces")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length; returns matches of ranges.

    A match ``(length, rank, n, sequence, offset)`` puts the pieces of that length with ranks ``rank``
    to ``rank + n - 1`` into the ``n`` sequences from ``sequence`` on, each at ``offset``.
    """
    matches: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # runs of sequences (first, how many) by gap
    opened = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            gap = min((g for g in gaps if g >= length), default=None)
            if gap is None:
                n = -(-left // (capacity // length))
                gap, gaps[capacity] = capacity, [(opened, n)]
                opened += n
            runs = gaps[gap]
            first, n = runs.pop()
            if not runs:
                del gaps[gap]
            if n > left:
                gaps.setdefault(gap, []).append((first + left, n - left))
                n = left
            matches.append((length, rank, n, first, capacity - gap))
            if gap > length:
                gaps.setdefault(gap - length, []).append((first, n))
            rank, left = rank + n, left - n
    return matches


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences of ``capacity`` tokens.

    ``pieces`` needs ``doc_id, piece, length`` with lengths from 1 to ``capacity``; other columns pass
    through. Sequences are filled from offset 0 without holes. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    matches = best_fit(counts, capacity)
    schema = "length long, rank long, n long, first long, offset long"
    table = spark.createDataFrame(matches, schema).groupBy("length").agg(
        F.sort_array(F.collect_list(F.struct("rank", "first", "offset"))).alias("__ranges")
    )
    named = pieces.withColumn("__name", F.concat_ws(":", "doc_id", "piece"))
    ranked = running_start(named, "length", "__name", F.lit(1), "__rank")
    # The table has one row per length, so at most ``capacity`` rows.
    found = ranked.join(F.broadcast(table), "length").withColumn(
        "__range", F.element_at(F.filter("__ranges", lambda r: r["rank"] <= F.col("__rank")), -1)
    )
    return found.select(
        *[F.col(f"`{c}`") for c in pieces.columns],
        (F.col("__range.first") + F.col("__rank") - F.col("__range.rank")).alias("sequence_id"),
        F.col("__range.offset").alias("offset"),
    )


def packed_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 2, with_ids: bool = False
) -> DataFrame:
    """Tokenize ``docs`` and pack the pieces; ``tokenizer`` defaults to the one in $TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(tokenized_pieces(docs, tokenizer, capacity, end_id, with_ids), capacity)
