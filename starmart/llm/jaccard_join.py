"""Link documents whose sets of word n-grams are similar, by T-occurrence search.

Two sets can only reach the required similarity if they share at least T n-grams. So if each document
leaves out T - 1 of its n-grams, what is left must still meet every partner. Left out are the most
frequent ones: the search merges the short inverted lists of the rare n-grams to find candidates, and
looks up the others, whose lists are long, by binary search in a candidate's own sorted set. This is
the split of lists that the DivideSkip algorithm makes.

In Spark this takes these steps.

1. Each document becomes a sorted set of hashed n-grams. Documents with equal sets form a class, and
   only one of each class goes on.
2. How many classes hold an n-gram is counted, at first for the n-grams with the smallest hashes: a share
   of each set that is large enough to hold its short lists. The order "counted ones by frequency, then
   the others by hash" is the same for all documents, which is all that exactness needs. A class whose
   short lists hold no other class has no partner. The n-grams of those that are left are then all
   counted anew, which leaves fewer classes with shorter lists.
3. Classes connected through short lists form groups, and the search runs within groups. Small groups
   share a task. A large one is dealt out in blocks and every two blocks meet in a task, so that no task
   holds a whole group. A task skips pairs that its links connect already, so it returns fewer links
   than it has classes.
4. Connected components of all links give the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import small_batches, stored, stored_map
from starmart.llm.components import components
from starmart.operators.joins import broadcast_if_small

COUNTED_SHARE = 0.25  # of all hashes
BLOCK = 500  # classes in a block; a task holds two

_ODD = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _power_tables(length: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64, and a random number for each byte."""
    if not _powers or len(_powers[0]) < length:
        size = max(1 << 16, 1 << (length - 1).bit_length())
        bases = (_ODD, pow(_ODD, -1, 1 << 64))
        _powers[:] = [np.multiply.accumulate(np.full(size, base, np.uint64)) for base in bases]
        _powers.append(_mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD)))
    return _powers


def word_hashes(text: str) -> np.ndarray:
    """One hash for each run of characters that are not ASCII white space, with A-Z in lower case."""
    data = np.frombuffer(text.encode().lower(), np.uint8)
    up, down, values = _power_tables(len(data) + 1)
    blank = np.concatenate([[True], (data == 32) | ((data >= 9) & (data <= 13)), [True]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is the sum over its bytes, moved to the front of the text.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * up[: len(data)], dtype=np.uint64)])
    return _mixed((sums[ends] - sums[starts]) * down[starts])


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted set of hashed ``words``-grams; a text with fewer words is one n-gram, one without none."""
    hashes = word_hashes(text or "")
    n = min(words, len(hashes))
    if not n:
        return hashes
    out = hashes[: len(hashes) - n + 1]
    for i in range(1, n):
        out = _mixed(out * np.uint64(_ODD) + hashes[i : len(hashes) - n + 1 + i])
    return np.unique(out)


def _least_overlap(size: int, percent: int) -> int:
    return -(-percent * size // 100)


def _links(ids: np.ndarray, sets: list[np.ndarray], short: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the given sets as all their similar pairs would."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    lists: dict[int, list[int]] = {}
    label, members = np.arange(len(sets)), {i: [i] for i in range(len(sets))}
    links = []
    for x in order:
        mine = [lists.setdefault(gram, []) for gram in short[x].tolist()]
        merged = np.array([y for one in mine for y in one], int)
        found, times = np.unique(merged, return_counts=True)
        for y in found[np.argsort(-times, kind="stable")]:
            if label[x] == label[y] or 100 * len(sets[y]) < percent * len(sets[x]):
                continue
            at = np.searchsorted(sets[x], sets[y])
            both = int((sets[x][np.minimum(at, len(sets[x]) - 1)] == sets[y]).sum())
            if 100 * both >= percent * (len(sets[x]) + len(sets[y]) - both):
                links.append((int(ids[x]), int(ids[y])))
                keep, gone = sorted((label[x], label[y]), key=lambda g: -len(members[g]))
                label[members[gone]] = keep
                members[keep] += members.pop(gone)
        for one in mine:
            one.append(x)
    return links


def _short_lists(sets: DataFrame, percent: int) -> DataFrame:
    """``doc_id, short``: the n-grams whose lists each set has to search, for sets that may have a partner.

    ``sets`` has ``doc_id, size, grams``; ``grams`` may be a part of the set, if it is long enough for the
    short lists and chosen alike for all sets. N-grams that only one set has come first in the order and
    need no search, so a set with enough of them is left out.
    """
    entries = sets.select("doc_id", F.explode("grams").alias("gram"))
    counts = entries.groupBy("gram").agg(F.count("*").alias("times")).where("times > 1")
    shared = entries.join(counts, "gram").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("times", "gram"))).alias("shared")
    )
    searched = f"cast(size - ceil({percent} * size / 100) + 1 - (length - size(shared)) as int)"
    short = shared.join(sets.select("doc_id", "size", F.size("grams").alias("length")), "doc_id")
    return short.withColumn("n", F.expr(searched)).where("n > 0").select(
        "doc_id", F.expr("transform(slice(shared, 1, n), s -> s.gram)").alias("short")
    )


def similar_documents(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two documents link when their sets
    of ``words``-grams share at least ``percent`` hundredths of their union. ``component_id`` is the
    smallest ``doc_id`` that links reach, the document itself included. A null text, an empty one or one
    of white space alone has no n-grams and no links. Rows that repeat a ``doc_id`` with other texts count
    as one node. An empty table gives an empty result.
    """
    signed = lambda grams: grams.view("int64")
    limit = np.uint64(int(COUNTED_SHARE * 2**64))

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                grams = shingles(text, words)
                least = len(grams) - _least_overlap(len(grams), percent) + 1 if len(grams) else 0
                head = grams[: max(least, np.searchsorted(grams, limit))]
                sums = [int(signed(x.sum(dtype=np.uint64, keepdims=True))[0]) for x in (grams, _mixed(grams))]
                rows.append((doc_id, len(grams), *sums, signed(head)))
            yield pd.DataFrame(rows, columns=["doc_id", "size", "sum", "mixed_sum", "head"])

    schema = "doc_id long, size long, sum long, mixed_sum long, head array<long>"
    profiles = stored_map(docs.select("doc_id", "text"), profile, schema, "similar_profiles")
    same = ["size", "sum", "mixed_sum"]
    firsts = profiles.where("size > 0").groupBy(*same).agg(F.min("doc_id").alias("class_id"))
    members = stored(
        profiles.select("doc_id", *same).join(firsts, same, "left").select("doc_id", "size", "class_id"), "similar_classes"
    )

    classes = members.where("doc_id = class_id").select("doc_id")
    heads = profiles.join(broadcast_if_small(classes), "doc_id", "left_semi").select("doc_id", "size", F.col("head").alias("grams"))
    partnered = stored(_short_lists(heads, percent).select("doc_id").distinct(), "similar_partnered")

    def whole_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [signed(shingles(t, words)) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "size": [len(g) for g in grams], "grams": grams})

    wanted = docs.select("doc_id", "text").join(broadcast_if_small(partnered), "doc_id", "left_semi")
    sets = stored_map(wanted, whole_sets, "doc_id long, size long, grams array<long>", "similar_sets")
    short = stored(_short_lists(sets, percent), "similar_short_lists")

    in_lists = short.select("doc_id", F.explode("short").alias("gram"))
    first = in_lists.groupBy("gram").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    groups = components(in_lists.join(first, "gram").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    groups = groups.unionAll(groups.select("component", "component").distinct())
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    tasks = max(1, groups.count() // BLOCK)
    placed = stored(
        groups.join(sizes, "component").join(short, F.col("node") == F.col("doc_id")).select("doc_id", "component", "n", "short"),
        "similar_groups",
    )

    blocks, own = F.ceil(F.col("n") / BLOCK), F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / BLOCK))
    pairs = F.transform(
        F.sequence(F.lit(0), blocks - 1), lambda other: F.concat_ws(":", "component", F.least(own, other), F.greatest(own, other))
    )
    alone = F.array(F.pmod(F.xxhash64("component"), F.lit(tasks)).cast("string"))
    dealt = placed.join(sets.select("doc_id", "grams"), "doc_id").withColumn("task", F.explode(F.when(blocks > 1, pairs).otherwise(alone)))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("doc_id")
        unsigned = lambda column: [np.asarray(x, "int64").view(np.uint64) for x in rows[column]]
        found = _links(rows["doc_id"].to_numpy(), unsigned("grams"), unsigned("short"), percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    links = dealt.select("task", "doc_id", "grams", "short").groupBy("task").applyInPandas(search, "a long, b long")
    with small_batches(docs.sparkSession):
        joined = components(links).withColumnRenamed("node", "class_id")
    component = F.coalesce("component", "class_id", "doc_id").alias("component_id")
    return members.join(joined, "class_id", "left").select("doc_id", F.col("size").alias("n_shingles"), component)


def drop_similar_documents(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest ``doc_id``, unchanged."""
    dropped = similar_documents(docs, words, percent).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
