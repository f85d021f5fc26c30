"""Mix sources of documents to target weights.

The words of each source are laid end to end and cut into blocks of a fixed length. The mix is a
number of output shards, each filled with slots. Every slot of a source lands in a shard by an
independent pseudorandom draw, so a source's counts over the shards are a multinomial draw whose sum
meets the source's target. Slot i of a source maps to a block through a pseudorandom permutation of
the source's block numbers; when a source is to be repeated, its slots run through the permutation
again. Blocks then join the slots by source and number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import WORD, running_start, stored
from starmart.operators.keys import add_surrogate_key

BLOCK_WORDS = 512
# A source with fewer than this many full blocks is cut into shorter ones, to meet its target closely.
LEAST_BLOCKS = 1024
SLOTS_PER_SHARD = 4096
# Multipliers of the permutations. No number of blocks is a multiple of all three.
PRIMES = (536870909, 536870879, 536870869)


def source_targets(sizes: DataFrame, weights: Sequence[float], repeats: float) -> DataFrame:
    """Words to take from each source: ``source_no, source, source_size, target``.

    Sources in code-point order, null last, get ``weights`` in turn and share the sum of all sizes.
    A target above ``repeats`` times its source's size stops there, and the excess goes to the other
    sources by weight until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = add_surrogate_key(totals, "source_no", [F.col("source").isNull(), F.col("source")])
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = stored(
        numbered.withColumn("weight", F.element_at(turn, (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int"))),
        "mixing_sources",
    )
    total, free = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    limit = F.col("source_size") * float(repeats)
    rate, held = (total or 0) / (free or 1), -1
    while True:
        full = limit < F.col("weight") * rate
        n, used, free = sources.agg(
            F.count_if(full), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if n == held or not free:
            break
        held, rate = n, (total - (used or 0)) / free
    return sources.withColumn("target", F.least(limit, F.col("weight") * rate)).drop("weight")


def _permuted(index: Column, blocks: Column, key: Column) -> Column:
    factor = F.when(blocks % PRIMES[0] != 0, PRIMES[0]).when(blocks % PRIMES[1] != 0, PRIMES[1]).otherwise(PRIMES[2])
    return (F.pmod(index * F.pmod(factor, blocks), blocks) + F.pmod(F.xxhash64(key), blocks)) % blocks


def mix(docs: DataFrame, weights: Sequence[float], repeats: float = 3.0) -> tuple[DataFrame, DataFrame]:
    """Sizes and targets of ``docs``, and the parts of documents that the mix takes.

    ``docs`` needs ``doc_id, text, source``; other columns are ignored. The first result has one row
    per document: ``doc_id, size, source_size, target``. The second has one row for each part of a
    document in a slot: ``doc_id, shard, slot, pass, start, words``; ``start`` is the part's first word
    in the document and ``pass`` counts how often the mix has been through the source.

    A null text has no words; a document without words is never taken. A null source is a source of
    its own. No document is taken more than ``repeats`` times (rounded up). Reruns take the same parts,
    however the input is partitioned. Rows that repeat a ``doc_id`` are further documents.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", words.alias("size")), "mixing_sizes")
    sources = source_targets(sizes, weights, repeats)
    length = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.col("source_size") / LEAST_BLOCKS)))
    sources = stored(
        sources.withColumn("length", length.cast("long"))
        .withColumn("blocks", F.ceil(F.col("source_size") / F.col("length")))
        .withColumn("slots", F.round(F.col("target") / F.col("length")).cast("long")),
        "mixing_targets",
    )
    joined = sizes.alias("d").join(sources.alias("s"), F.expr("d.source <=> s.source"))
    rows = stored(joined.select("doc_id", "size", "source_no", "source_size", "target", "length"), "mixing_documents")

    placed = running_start(rows.where("size > 0"), "source_no", "doc_id", F.col("size"), "from")
    cut = F.expr("explode(sequence(from div length, (from + size - 1) div length))")
    blocks = placed.select("*", cut.alias("block")).select(
        "source_no",
        "block",
        "doc_id",
        F.greatest(F.lit(0), F.col("block") * F.col("length") - F.col("from")).alias("start"),
        F.expr("least(size, (block + 1) * length - from)").alias("end"),
    )

    shards = max(1, (sources.agg(F.sum("slots")).first()[0] or 0) // SLOTS_PER_SHARD)
    runs = sources.where("slots > 0").select(
        "source_no", "blocks", "slots", F.expr(f"explode(sequence(0, (slots - 1) div {SLOTS_PER_SHARD}))").alias("run")
    )
    each = F.expr(f"explode(sequence(run * {SLOTS_PER_SHARD}, least(slots, (run + 1) * {SLOTS_PER_SHARD}) - 1))")
    slots = runs.repartition("source_no", "run").select("source_no", "blocks", each.alias("i"))
    draw = F.xxhash64("source_no", "i")
    slots = slots.select(
        "source_no",
        _permuted(F.col("i") % F.col("blocks"), F.col("blocks"), F.col("source_no")).alias("block"),
        F.expr("i div blocks").alias("pass"),
        F.pmod(draw, F.lit(shards)).alias("shard"),
        F.xxhash64("source_no", "i", F.lit("slot")).alias("slot"),
    )
    parts = slots.join(blocks, ["source_no", "block"]).select(
        "doc_id", "shard", "slot", "pass", "start", (F.col("end") - F.col("start")).alias("words")
    )
    return rows.select("doc_id", "size", "source_size", "target"), parts


def mixed_documents(docs: DataFrame, weights: Sequence[float], repeats: float = 3.0) -> DataFrame:
    """The mix as documents: for each pass over a source, each document with the words taken from it.

    Has the columns of ``docs``. A document taken whole keeps its text as it is; otherwise the taken
    words stand with the white space before them. ``n_chars`` follows the text.
    """
    sizes, parts = mix(docs, weights, repeats)
    taken = parts.groupBy("doc_id", "pass").agg(
        F.sum("words").alias("__words"), F.sort_array(F.collect_list(F.struct("start", "words"))).alias("__parts")
    )
    taken = taken.join(sizes.select("doc_id", F.col("size").alias("__size")).distinct(), "doc_id").drop("pass")
    words = F.expr(r"regexp_extract_all(text, '[\\x20\\x09-\\x0D]*[^\\x20\\x09-\\x0D]+', 0)")
    pieces = F.transform("__parts", lambda p: F.slice(F.col("__all"), (p["start"] + 1).cast("int"), p["words"].cast("int")))
    whole = F.col("__words") >= F.col("__size")
    text = F.when(whole, F.col("text")).otherwise(F.ltrim(F.array_join(F.flatten(pieces), "")))
    out = docs.join(taken, "doc_id").withColumn("__all", F.when(~whole, words)).withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns])
