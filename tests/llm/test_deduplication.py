"""Exact and near duplicates against brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.llm import jaccard_join
from starmart.llm.components import components
from starmart.llm.exact_dedup import KEY_BITS, drop_exact_duplicates, exact_duplicates, split_buckets
from starmart.llm.jaccard_join import drop_similar_documents, similar_documents


def _texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}


@pytest.mark.parametrize("name", ["mixed", "odd_documents", "nothing"])
def test_exact_duplicates_equal_grouping_in_memory(request, name):
    docs = request.getfixturevalue(name)
    texts, groups = _texts(docs), defaultdict(list)
    for doc_id, text in texts.items():
        groups[text].append(doc_id)
    want = {
        (d, max(groups[t]), len(groups[t]), d == max(groups[t]), hashlib.sha256(t.encode()).hexdigest())
        for d, t in texts.items()
    }
    found = exact_duplicates(docs, capacity=10)
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(texts)


def test_dropping_exact_duplicates_keeps_rows_whole(mixed):
    kept = drop_exact_duplicates(mixed)
    assert kept.columns == mixed.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 4, 5, 7, 8, 9, 10, 11, 12]


def test_only_overfull_buckets_split(spark):
    # Half of the keys share their first ten bits.
    keys = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, F.shiftrightunsigned(F.xxhash64("id"), 14))
        .otherwise(F.shiftrightunsigned(F.xxhash64("id"), 64 - KEY_BITS)).alias("key")
    )
    directory = split_buckets(keys, 500).collect()
    bits = {r["bucket"]["bits"] for r in directory}
    assert min(bits) < max(bits)


def _ngrams(text, n):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _brute_components(texts, n, percent):
    sets = {d: _ngrams(t, n) for d, t in texts.items()}
    label, lists = {d: d for d in sets}, defaultdict(list)
    for d in sorted(sets):
        for other, both in Counter(o for gram in sets[d] for o in lists[gram]).items():
            if 100 * both >= percent * (len(sets[d]) + len(sets[other]) - both) and label[d] != label[other]:
                low, high = sorted((label[d], label[other]))
                label = {k: low if v == high else v for k, v in label.items()}
        for gram in sets[d]:
            lists[gram].append(d)
    return {(d, len(sets[d]), label[d]) for d in sets}


@pytest.mark.parametrize("name", ["mixed", "documents", "odd_documents", "nothing"])
def test_similar_documents_equal_brute_force(request, name):
    docs = request.getfixturevalue(name)
    found = similar_documents(docs)
    assert {tuple(r) for r in found.collect()} == _brute_components(_texts(docs), 4, 85)


def test_one_row_of_each_text_stays(spark):
    rows = [(1, "a", 1), (5, "a", 2), (5, "a", 3), (5, "b", 4), (9, "b", 5), (None, "b", 6), (None, "c", 7), (None, "c", 8), (2, "", 9), (3, None, 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept long")
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["text"] or "", r["doc_id"]) for r in kept.collect()) == [("", 3), ("a", 5), ("b", 9), ("c", None)]


def test_large_group_of_near_copies_is_dealt_out_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 20)
    draw = random.Random(1)
    base = [f"w{i}" for i in range(80)]
    texts = {}
    for i in range(150):  # copies with up to three changed words, some too far from the others
        words = list(base)
        for _ in range(draw.choice([1, 2, 3])):
            words[draw.randrange(80)] = f"new{draw.randrange(1000)}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = _brute_components(texts, 4, 85)
    assert {tuple(r) for r in similar_documents(docs).collect()} == want
    assert len({c for *_, c in want}) < 150
    kept = drop_similar_documents(docs, 4, 85)
    assert {r["doc_id"] for r in kept.collect()} == {c for *_, c in want}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(7, 7), (39, 2)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {i: 100 for i in range(101, 161)} | {i: 2 for i in range(5, 40)}
    assert {r["node"]: r["component"] for r in found} == want
