"""Identify languages with interpolated Kneser-Ney models of characters.

One model per language gives the probability of a character after the three before it; longer
contexts are smoothed with shorter ones by Kneser-Ney counts. All languages share one table per order:
a sorted array of packed character runs beside an array with each language's log-probability. A text
gets the language with the lowest cross-entropy per character. The scale of the scores and the limit
beyond which a text resembles no learned language are calibrated on labelled texts kept apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import stored_map

ORDER = 4  # characters in a run; four of 16 bits fill the packed key
DISCOUNT = 0.75
PART = 1 << 15  # characters of a text that are looked up at a time
UNKNOWN = "und"
MARGIN = 1.0  # nats per character between the calibration texts and the first that are rejected
_BITS = np.uint64(16)


def letters(text: str) -> np.ndarray:
    """The text's letters in lower case as numbers, every run of other characters as one space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    short = np.where(codes > 0xFFFF, codes & 0x7FFF | 0x8000, codes)  # rare scripts may share numbers with others
    codes = np.where(_is_letter()[codes], short, 32)
    keep = codes != 32
    keep[1:] |= codes[:-1] != 32
    return codes[keep].astype(np.uint64)


_LETTER: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _LETTER:
        _LETTER.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    return _LETTER[0]


def runs(codes: np.ndarray) -> np.ndarray:
    """For each character, the packed run of ``ORDER`` characters that ends there."""
    padded = np.concatenate([np.full(ORDER - 1, 32, np.uint64), codes])
    packed = np.zeros(len(codes), np.uint64)
    for i in range(ORDER):
        packed = (packed << _BITS) | padded[i : i + len(codes)]
    return packed


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


@dataclass
class LanguageModel:
    """Sorted keys with a row of values per language, from the longest order down to single characters."""

    languages: list[str]
    runs: list[tuple[np.ndarray, np.ndarray]]  # log-probability of the last character
    contexts: list[tuple[np.ndarray, np.ndarray]]  # log-weight of the next shorter order
    sharpness: float = 1.0
    limit: float = np.inf

    def log_probabilities(self, packed: np.ndarray, order: int = ORDER) -> np.ndarray:
        keys, values = self.runs[ORDER - order]
        at, known = _lookup(keys, packed)
        out = values[at]
        if not known.all():
            missing = packed[~known]
            if order == 1:
                out[~known] = values.min(axis=0)
            else:
                contexts, weights = self.contexts[ORDER - order]
                at, seen = _lookup(contexts, missing >> _BITS)
                shorter = missing & np.uint64((1 << 16 * (order - 1)) - 1)
                out[~known] = weights[at] * seen[:, None] + self.log_probabilities(shorter, order - 1)
        return out

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text in each language, and how many characters it has."""
        sizes = np.zeros(len(texts), int)
        out = np.zeros((len(texts), len(self.languages)))
        for i, text in enumerate(texts):
            codes = letters(text or "")
            if (codes != 32).any():
                sizes[i], packed = len(codes), runs(codes)
                for at in range(0, len(packed), PART):
                    out[i] -= self.log_probabilities(packed[at : at + PART]).sum(axis=0, dtype=float)
                out[i] /= len(codes)
        return out, sizes


def _fit(counts: pd.DataFrame) -> LanguageModel:
    """The model from ``lang, run, n``, how often each run of ``ORDER`` characters occurs."""
    languages = sorted(counts["lang"].unique())
    column = counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int)
    keys, row = np.unique(counts["run"].to_numpy("int64").view(np.uint64), return_inverse=True)
    seen = np.zeros((len(keys), len(languages)))
    seen[row, column] = counts["n"]
    orders = [(keys, seen)]
    for order in range(ORDER - 1, 0, -1):  # shorter runs count the different characters before them
        keys, row = np.unique(orders[-1][0] & np.uint64((1 << 16 * order) - 1), return_inverse=True)
        before = np.zeros((len(keys), len(languages)))
        np.add.at(before, row, orders[-1][1] > 0)
        orders.append((keys, before))

    tables, contexts = [], []
    shorter_keys, shorter = np.zeros(1, np.uint64), np.full((1, len(languages)), 1 / (len(orders[-1][0]) + 1))
    for order, (keys, seen) in zip(range(1, ORDER + 1), reversed(orders)):
        heads, row = np.unique(keys >> _BITS, return_inverse=True)
        total, different = np.zeros((2, len(heads), len(languages)))
        np.add.at(total, row, seen)
        np.add.at(different, row, seen > 0)
        weight = np.where(total > 0, DISCOUNT * different / np.maximum(total, 1), 1.0)
        tail = np.searchsorted(shorter_keys, keys & np.uint64((1 << 16 * (order - 1)) - 1))
        direct = np.maximum(seen - DISCOUNT, 0) / np.maximum(total[row], 1)
        shorter_keys, shorter = keys, direct + weight[row] * shorter[tail]
        tables.insert(0, (keys, np.log(shorter).astype("float32")))
        contexts.insert(0, (heads, np.log(weight).astype("float32")))
    return LanguageModel(languages, tables, contexts)


def train(labelled: DataFrame, per_language: int = 1000) -> LanguageModel | None:
    """Learn every value of ``lang`` from ``doc_id, text, lang``; None if there is nothing to learn from.

    About ``per_language`` texts of each language are used, whole, chosen by a hash of ``doc_id``; rows
    without text or language are left out. A fifth of them only calibrates.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return None
    places = 10**15
    place = F.pmod(F.xxhash64("doc_id"), F.lit(places))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, places * min(per_language, n) // n)])
    chosen = usable.where(place < share[F.col("lang")])
    apart = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                run, n = np.unique(np.concatenate([runs(letters(t)) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "run": run.view("int64"), "n": n})

    counted = stored_map(chosen.where(~apart), count, "lang string, run long, n long", "language_runs")
    rows = counted.groupBy("lang", "run").agg(F.sum("n").alias("n")).collect()
    if not rows:
        return None
    model = _fit(pd.DataFrame(rows, columns=["lang", "run", "n"]))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            entropy, size = model.entropies(list(batch["text"]))
            yield pd.DataFrame({"lang": batch["lang"], "entropy": list(entropy), "size": size})

    schema = "lang string, entropy array<double>, size long"
    checked = stored_map(chosen.where(apart), measure, schema, "language_calibration")
    known = [r for r in checked.where("size > 0").collect() if r["lang"] in model.languages]
    if known:
        entropy = np.array([r["entropy"] for r in known])
        truth = np.array([model.languages.index(r["lang"]) for r in known])

        def loss(sharpness: float) -> float:
            right = _scores(entropy, sharpness)[np.arange(len(truth)), truth]
            return -np.log(np.maximum(right, 1e-12)).mean()

        model.sharpness = min((1.0, 2.0, 4.0, 8.0, 16.0, 32.0), key=loss)
        size = np.array([r["size"] for r in known])
        model.limit = float((entropy.min(axis=1) - chance(size)).max()) + MARGIN
    return model


def chance(size: np.ndarray) -> np.ndarray:
    """How far the cross-entropy of a text of ``size`` characters may lie above its language's by chance.

    The log-probabilities of single characters deviate by about two nats; three deviations of their mean.
    """
    return 6 / np.sqrt(np.maximum(size, 1))


def _scores(entropy: np.ndarray, sharpness: float) -> np.ndarray:
    weight = np.exp(-sharpness * (entropy - entropy.min(axis=1, keepdims=True)))
    return weight / weight.sum(axis=1, keepdims=True)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for each row of ``docs``, from the whole ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if nothing was
    learned; these are not accepted. Other texts get the best language, and are accepted unless their
    cross-entropy lies beyond that of all calibration texts by more than ``MARGIN``, chance set apart: a
    few characters tell little, so short texts have more room.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": UNKNOWN, "score": 0.0, "accepted": False})
            if model and len(batch):
                entropy, size = model.entropies(list(batch["text"]))
                some, best = size > 0, entropy.argmin(axis=1)
                out["lang_pred"] = np.where(some, np.array(model.languages, object)[best], UNKNOWN)
                out["score"] = np.where(some, _scores(entropy, model.sharpness).max(axis=1), 0.0)
                out["accepted"] = some & (entropy.min(axis=1) < model.limit + chance(size))
            yield out

    schema = "doc_id long, lang_pred string, score double, accepted boolean"
    return stored_map(docs.select("doc_id", "text"), predict, schema, "languages")


def drop_unknown_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` without the texts that ``identify`` does not accept, all columns unchanged.

    Each row is judged by its own text, also where rows repeat a ``doc_id`` or have none.
    """
    row = F.xxhash64("doc_id", "text")
    rejected = identify(docs.select(row.alias("doc_id"), "text"), model).where("not accepted")
    kept = docs.withColumn("__row", row).join(rejected.select(F.col("doc_id").alias("__row")), "__row", "left_anti")
    return kept.drop("__row")
