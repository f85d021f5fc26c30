"""Fill-in-the-middle texts and importance resampling against plain versions of their rules."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm.fill_in_middle import fill_in_middle, restored
from starmart.llm.jobs import documents_like_benchmark, documents_to_fill_in
from starmart.llm.resampling import resample, resampled_documents


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_form(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n, h = len(units), [int(sha(f"1:{'' if doc_id is None else doc_id}")[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_middles_move_as_the_rule_says(spark, mixed):
    # Made-up texts with markers, parts of markers and characters of every width.
    texts = ["<P>", "a<M>b", "<S", "S><", "<<S>", "<P <M", "😀é<", "\n\r\n", "Aa1 bB", "x"]
    more = spark.createDataFrame([(100 * i + j, t) for i in range(1, 30) for j, t in enumerate(texts)] + [(None, "no id")], "doc_id long, text string")
    docs = mixed.select("doc_id", "text").unionAll(more)
    rows = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    want = Counter((r["doc_id"], *expected_form(r["doc_id"], r["text"]), r["text"] or "") for r in docs.collect())
    assert Counter(tuple(r) for r in rows) == want
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


def test_fill_in_report(spark, sf0001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = documents_to_fill_in(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, form, prefix, middle, output = expected_form(r["doc_id"], texts[r["doc_id"]])
        assert tuple(r) == (r["doc_id"], n, form, prefix, middle, sha(output), sha(texts[r["doc_id"]] or ""))


def expected_draw(docs, targets, percent=25):
    def features(text):
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        both = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        return len(words), [zlib.crc32(f.encode()) % 10000 for f in both]

    found = [(doc_id, *features(text)) for doc_id, text in docs]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for x in targets for b in features(x)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in s}
    out = []
    for doc_id, words, f in found:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(sha(f"7:{'' if doc_id is None else doc_id}")[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(f), weight, score, None, words])
    long = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(long[: percent * len(long) // 100], 1):
        row[4] = rank
    return Counter(tuple(r[:5]) for r in out)


def test_draw_equals_plain_sums(spark, sf0001):
    docs, target = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "benchmark"))
    want = expected_draw([(r["doc_id"], r["text"]) for r in docs.collect()], [r["text"] for r in target.collect()])
    assert Counter(tuple(r) for r in documents_like_benchmark(spark, sf0001).collect()) == want


def test_draw_of_odd_rows(spark, mixed, nothing):
    target = mixed.select("text")
    want = expected_draw([(r["doc_id"], r["text"]) for r in mixed.collect()], [r["text"] for r in target.collect()], 50)
    assert Counter(tuple(r) for r in resample(mixed, target, percent=50).collect()) == want
    kept = resampled_documents(mixed, target, percent=50)
    assert kept.columns == mixed.columns and kept.count() == sum(r[4] is not None for r in want.elements())
    assert resample(nothing, target).count() == 0 and resample(mixed, target.limit(0)).count() == mixed.count()


@pytest.mark.parametrize("size", [100, 3_000_000])
def test_parts_of_long_texts_join(size):
    from starmart.llm.resampling import bucket_counts

    text = "Ab cé, " * (size // 7)
    words, counts = bucket_counts(text)
    assert words == 2 * (size // 7) and counts.sum() == 2 * words - 1
    assert counts[zlib.crc32("ab cé".encode()) % 10000] == size // 7
