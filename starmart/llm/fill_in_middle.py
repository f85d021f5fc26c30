"""Rearrange texts so that a model learns to fill in a missing middle.

A text is a row of units: words of ASCII letters, and every other character by itself. Two cuts between
units part it into prefix, middle and suffix, and the middle moves to the end, behind markers. One full
match of the repeated unit finds them all: the matcher keeps the end of every repetition, so their number
and both cuts are read from one list.

Cuts and form depend on the document's id alone, so reruns and retried tasks give the same texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import stored_map

# Possessive, so that the matcher keeps nothing to go back to.
UNITS = regex.compile(r"([A-Za-z]++|[^A-Za-z])*+")
PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")


def rearranged(text: str, key: str, plain_from: int, spm_below: int) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, characters of prefix and middle, and the new text; see ``fill_in_middle``."""
    ends = [0, *UNITS.fullmatch(text).ends(1)]
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, two, plain, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or plain % 100 >= plain_from or any(marker in text for marker in MARKERS):
        return len(ends) - 1, "plain", None, None, text
    first, last = sorted((ends[one % len(ends)], ends[two % len(ends)]))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if order % 100 < spm_below:
        return len(ends) - 1, "spm", first, last - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return len(ends) - 1, "psm", first, last - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def restored(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form."""
    parts = F.split(output, "|".join(MARKERS))
    psm, spm = F.concat(parts[1], parts[3], parts[2]), F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def fill_in_middle(docs: DataFrame, rate: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output``, one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``n`` is the number of units. About
    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of these as ``spm`` (suffix,
    prefix, middle), the others as ``psm`` (prefix, suffix, middle). A null text counts as empty. Empty
    texts and those that hold a marker already stay ``plain``, with null lengths. Rows that repeat a
    ``doc_id`` draw the same numbers, and so do all rows without one.
    """

    def rearrange(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["n", "form", "prefix_chars", "middle_chars", "output"]
        for batch in batches:
            rows = [rearranged(t or "", k, rate, suffix_first) for t, k in zip(batch["text"], batch["key"])]
            out = pd.DataFrame(rows, columns=names).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})
            yield out.assign(doc_id=batch["doc_id"].to_numpy())

    key = F.concat_ws(":", F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    schema = "n long, form string, prefix_chars long, middle_chars long, output string, doc_id long"
    found = stored_map(docs.select("doc_id", "text", key.alias("key")), rearrange, schema, "fill_in_middle")
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output")
