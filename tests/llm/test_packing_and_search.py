"""Mixing, packing and vector search."""

import math
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.mixing import mix, mixed_documents
from starmart.llm.packing import best_fit, load_tokenizer, packed_documents
from starmart.llm.vector_search import top_k

WEIGHTS = (5, 2, 1)


def _targets(sizes):
    """Shares by weight, with what exceeds three times a source's size dealt out again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        rate = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * rate > 3 * sizes[s]}
        for s in over or free:
            target[s] = 3.0 * sizes[s] if over else weight[s] * rate
        left -= sum(target[s] for s in over)
        free -= over or free
    return target


@pytest.mark.parametrize("name", ["mixed", "documents", "odd_documents", "nothing"])
def test_mix_meets_its_targets(request, name):
    docs = request.getfixturevalue(name)
    words = {r["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in docs.collect()}
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    sizes = defaultdict(int)
    for d, n in words.items():
        sizes[source[d]] += n
    target = _targets(sizes)
    rows, parts = mix(docs, WEIGHTS)
    taken = {r["doc_id"]: r["n"] for r in parts.groupBy("doc_id").agg(F.sum("words").alias("n")).collect()}
    by_source = defaultdict(int)
    for r in rows.collect():
        assert (r["size"], r["source_size"]) == (words[r["doc_id"]], sizes[source[r["doc_id"]]])
        assert math.isclose(r["target"], target[source[r["doc_id"]]], rel_tol=1e-9, abs_tol=1e-6)
        assert taken.get(r["doc_id"], 0) <= 3 * r["size"]
        by_source[source[r["doc_id"]]] += taken.get(r["doc_id"], 0)
    assert all(abs(by_source[s] - t) <= 0.01 * t + 2 for s, t in target.items())
    again = {r["doc_id"]: r["n"] for r in mix(docs.repartition(5), WEIGHTS)[1].groupBy("doc_id").agg(F.sum("words").alias("n")).collect()}
    assert again == taken


def test_mixed_documents_hold_the_words_taken(mixed):
    taken = mix(mixed, WEIGHTS)[1].groupBy("doc_id").agg(F.sum("words").alias("n")).collect()
    out = mixed_documents(mixed, WEIGHTS)
    assert out.columns == mixed.columns
    found = defaultdict(int)
    for r in out.collect():
        found[r["doc_id"]] += len(re.findall(r"[^\x20\x09-\x0D]+", r["text"]))
    assert dict(found) == {r["doc_id"]: r["n"] for r in taken}


def _check_packing(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]][r["piece"]] = r
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(texts)
    for doc_id, text in texts.items():
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for i in range(len(pieces[doc_id])):
            r = pieces[doc_id][i]
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            assert r["length"] == 1024 or i == 0
            at += r["length"]
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    total = sum(length for places in sequences.values() for _, length in places)
    return len(sequences), -(-total // 1024)


@pytest.mark.parametrize("name", ["mixed", "documents", "odd_documents"])
def test_sequences_hold_every_token_once(request, name):
    docs = request.getfixturevalue(name)
    used, least = _check_packing(docs, packed_documents(docs).collect())
    assert used <= 1.05 * least + 1


def test_packing_nothing(nothing):
    assert packed_documents(nothing).count() == 0


def test_best_fit_prefers_the_smallest_gap():
    # 7 and 6 leave gaps of 3 and 4; the pieces of 3 and 4 fill them.
    assert len({first + i for _, _, n, first, _ in best_fit({7: 1, 6: 1, 4: 1, 3: 1}, 10) for i in range(n)}) == 2


@pytest.mark.parametrize("width", [1, 7, 64])
def test_top_k_equals_brute_force(spark, width):
    draw = np.random.default_rng(width)
    centres = draw.normal(size=(5, width))
    vectors = [(i, [float(x) for x in centres[i % 5] + 0.1 * draw.normal(size=width)]) for i in range(3000)]
    vectors[10] = (10, vectors[100][1])  # a tie
    odd = [(5000, None), (5100, [None] * width), (5200, [math.nan] * width), (5300, [math.inf] * width)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in top_k(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    whole = np.floor(1024 * np.array([v for _, v in vectors], "float32").astype(float)).astype(int)
    want = {}
    for q in range(0, 3000, 100):
        scores = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:10]
        want[q] = [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert found == want
    assert top_k(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_long_runs_of_blanks_have_the_tokenizers_ids():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as file:
        encode = load_tokenizer(file.read())
    reference = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for text in ("a" + " " * 2_000_000 + "b c", "a" + "\n" * 20_001 + "b", " \n" * 10_000, " " * 15_000 + "a" + "\t" * 15_000 + " x", "a b" + "\u3000" * 12_000 + "."):
        assert encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids
