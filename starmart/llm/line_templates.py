"""Drop lines that recur across documents, also when some of their fields vary.

Lines are sorted into a tree of fixed depth, as log parsers do: by their number of tokens, then by their
first tokens, tokens with digits counting as variable. A leaf holds lines of one length and beginning, and
any number of templates. Its different lines are taken in the order of their hashes: each joins the first
template whose starting line it agrees with at enough positions, or starts a template of its own. Characters
of scripts written without spaces are tokens of their own.

Short lines and lines made mostly of variable fields, such as rows of numbers, say too little for a
template. They recur only as exact copies. A template or such a line that is found in more than one document
stays in the document with the smallest id and is dropped from the others.

Only hashes of lines and tokens are shuffled, and equal lines are counted once within each task first, so a
line that fills a third of the corpus is no heavier than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import stored, stored_map
from starmart.operators.joins import broadcast_if_small

LEADING = 4  # tokens that lead to a leaf
AGREEMENT = 70  # percent of its positions that a line must have in common with a template's first line
LEAST_TOKENS = 3  # shorter lines are compared as they are
LEAST_WORDS = 2  # so are lines with fewer words, and those with words at less than half of their positions
VARIABLE = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
WORDS = r"(?<!\S)[^\s\p{L}]*+\p{L}\S*+"
SPACELESS = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}])"
FIRST = 100  # lines of a leaf, about, that are placed before all others
FILLED = r"[^\s\u00A0\u3000\uFEFF]"


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line`` (its number), ``masked``, its text without variable tokens, ``leaf`` and ``own``, the line's hash.

    Lines that say too little for a template have no ``masked`` text.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\r?\n")).alias("line", "content"))
    lines = lines.where(F.col("content").rlike(FILLED)).withColumn("content", F.trim("content"))
    # Most lines have neither such characters nor digits and need no replacement.
    beyond_ascii = F.octet_length("content") > F.length("content")
    spaced = F.when(beyond_ascii, F.regexp_replace("content", SPACELESS, " $1 ")).otherwise(F.col("content"))
    lines = lines.withColumn("spaced", F.trim(spaced)).withColumn("digits", F.col("content").rlike("[0-9]"))
    masked = F.when(F.col("digits"), F.regexp_replace("spaced", VARIABLE, "<*>")).otherwise(F.col("spaced"))
    lines = lines.withColumn("masked", masked).withColumn("tokens", F.split("masked", r"\s+"))
    size = F.size("tokens")
    words = F.when(F.col("digits"), F.regexp_count("masked", F.lit(WORDS))).otherwise(size)
    telling = (size >= LEAST_TOKENS) & (words >= LEAST_WORDS) & (2 * words >= size)
    leaf = F.when(telling, F.xxhash64(size, F.slice("tokens", 1, LEADING))).otherwise(F.xxhash64("content"))
    own = F.when(telling, F.xxhash64("tokens")).otherwise(F.xxhash64(F.lit(1), "content"))
    return lines.select("doc_id", "line", F.when(telling, F.col("masked")).alias("masked"), leaf.alias("leaf"), own.alias("own"))


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``leaf, own, template`` of the lines that join another line's template; rows come sorted by leaf.

    A line and a template that agree at enough positions have at least one of the line's pieces in common, if
    there is one piece more than positions that may differ. Only such templates are compared.
    """
    current, templates, holding = None, [], {}
    for batch in batches:
        out = []
        for leaf, own, tokens in zip(batch["leaf"].tolist(), batch["own"].tolist(), batch["tokens"]):
            if leaf != current:
                current, templates, holding = leaf, [], {}
            size = len(tokens)
            pieces = size * (100 - AGREEMENT) // 100 + 1
            cuts = [LEADING + (size - LEADING) * i // pieces for i in range(pieces + 1)]
            keys = [(i, tokens[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            near = sorted({t for key in keys for t in holding.get(key, ())})
            same = (t for t in near if 100 * int((templates[t][1] == tokens).sum()) >= AGREEMENT * size)
            if (first := next(same, None)) is not None:
                out.append((leaf, own, templates[first][0]))
                continue
            for key in keys:
                holding.setdefault(key, []).append(len(templates))
            templates.append((own, tokens))
        yield pd.DataFrame(out, columns=["leaf", "own", "template"], dtype="int64")


def _placed(different: DataFrame) -> DataFrame:
    """``leaf, own, template`` of the lines in ``different`` that join another line's template.

    In a leaf with many lines, about the first ``FIRST`` are placed in one task. All others are compared with
    the templates of these wherever they are, and only what fits none of them is placed in one task again.
    The outcome is the same as if all lines were placed in turn.
    """

    def in_turn(lines: DataFrame, job: str) -> DataFrame:
        ordered = lines.select("leaf", "own", "tokens").repartition("leaf").sortWithinPartitions("leaf", "own")
        return stored_map(ordered, _joined, "leaf long, own long, template long", job)

    many = stored(different.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") > FIRST), "line_large_leaves")
    if many.isEmpty():
        return in_turn(different, "line_joined")
    # Hashes are spread evenly, so a line's own hash tells its place in its leaf.
    place = (F.col("own") / F.lit(2.0**64) + 0.5) * F.col("n")
    ranked = different.join(broadcast_if_small(many), "leaf", "left").withColumn("early", F.coalesce(place < FIRST, F.lit(True)))
    early = ranked.where("early")
    joined = in_turn(early, "line_joined")
    templates = early.where("n is not null").join(joined, ["leaf", "own"], "left_anti").groupBy("leaf").agg(
        F.array_sort(F.collect_list(F.struct("own", "tokens"))).alias("templates")
    )
    agrees = lambda t: 100 * F.size(F.array_intersect(t["tokens"], F.col("tokens"))) >= AGREEMENT * F.size("tokens")
    later = ranked.where("not early").join(templates, "leaf", "left")
    later = later.select("leaf", "own", "tokens", F.get(F.filter("templates", agrees), F.lit(0))["own"].alias("template"))
    later = stored(later, "line_later")
    fitting = later.where("template is not null").select("leaf", "own", "template")
    return joined.unionAll(fitting).unionAll(in_turn(later.where("template is null"), "line_last"))


def recurring_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``dropped``, the numbers of the lines that it repeats from an earlier document.

    Lines are numbered from 0. Documents that repeat nothing are left out.
    """
    lines = stored(_lines(docs), "line_hashes")
    varied = lines.groupBy("leaf").agg(F.min("own").alias("a"), F.max("own").alias("b")).where("a <> b").select("leaf")
    varied = broadcast_if_small(stored(varied, "line_leaves"))

    # Each different line of a leaf with several is placed once.
    hashes = F.transform(F.split("masked", r"\s+"), lambda token, position: F.xxhash64(position, token)).alias("tokens")
    different = lines.where("masked is not null").join(varied, "leaf", "left_semi").select("leaf", "own", hashes).distinct()
    joined = _placed(stored(different, "line_tokens"))

    named = lines.join(joined, ["leaf", "own"], "left")
    named = stored(named.select("doc_id", "line", "leaf", F.coalesce("template", "own").alias("own")), "line_templates")
    spread = named.groupBy("leaf", "own").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    again = named.join(spread.where("first < last"), ["leaf", "own"]).where("doc_id > first")
    return again.groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("dropped"))


def without_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines whose numbers are in ``dropped``."""
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda _, i: ~F.array_contains(dropped, i))
    return F.when(F.size(dropped) > 0, F.array_join(kept, "\n")).otherwise(text)


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the remaining ``text``, and ``n_lines`` and ``n_dropped`` beside it.

    ``docs`` needs ``doc_id`` and ``text``; other columns stay as they are. A null text stays null and has
    no lines. A line that repeats within one document only is kept, and so are blank
    lines. Rows that repeat a ``doc_id`` count as one document. Reruns drop the same lines.
    """
    found = docs.join(recurring_lines(docs).withColumnRenamed("dropped", "__dropped"), "doc_id", "left")
    dropped = F.coalesce("__dropped", F.array().cast("array<int>"))
    counts = {"n_lines": F.coalesce(F.size(F.split("text", "\n")), F.lit(0)), "n_dropped": F.size(dropped)}
    counts["n_lines"] = F.when(F.col("text").isNull(), 0).otherwise(counts["n_lines"])
    out = found.select(*[F.col(f"`{c}`") for c in docs.columns if c not in counts], "__dropped", *[v.alias(k) for k, v in counts.items()])
    return out.withColumn("text", without_lines(F.col("text"), dropped)).drop("__dropped")
