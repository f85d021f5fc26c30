"""Accept or reject URLs by rules and, where none fits, by their characters.

Rules name a host and the start of a path. The URLs that rules decide also teach two character models,
one of allowed and one of blocked URLs: Markov models of variable order, in which the counts of a long
context are smoothed with the estimate of the next shorter one. A URL that no rule fits is judged by
the mean difference of its log-likelihoods under both. The threshold is calibrated on URLs that the
models have not seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import stored

ORDER = 4  # characters of context
SMOOTHING = 2.0  # weight of the shorter context, in observations
HELD_OUT = 5  # one in so many ruled URLs calibrates the threshold
START = "\u0002"


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """What follows the first ``://``, its host with A-Z in lower case, and its path.

    All are empty for a null URL and for one without ``://``.
    """
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return rest, F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` with the longest rule that fits ``host`` and ``path`` and its verdict, null if none does.

    ``rules`` has ``rule``, a host followed by the start of a path, and ``verdict``. Every rule that can
    fit a URL is one of the host's endings followed by one of the path's beginnings, so URLs and rules
    meet by equality.
    """
    path = F.expr("substring(rule, locate('/', rule))")
    labels, lengths = rules.agg(
        F.max(F.size(F.split("rule", r"\."))), F.sort_array(F.collect_set(F.length(path)))
    ).first()
    label = F.split("host", r"\.")
    last = F.least(F.size(label), F.lit(labels or 1))
    endings = F.transform(F.sequence(F.lit(1), last), lambda n: F.array_join(F.slice(label, -n, n), "."))
    starts = F.filter(F.array(*map(F.lit, lengths or [0])), lambda n: n <= F.length("path"))
    pairs = F.transform(endings, lambda e: F.transform(starts, lambda n: F.concat(e, F.substring("path", F.lit(1), n))))
    tried = urls.withColumn("rule", F.explode_outer(F.flatten(pairs))).join(rules, "rule", "left")
    fits = F.when(F.col("verdict").isNotNull(), F.struct(F.length("rule").alias("n"), "rule", "verdict"))
    best = tried.groupBy(*urls.columns).agg(F.max(fits).alias("best"))
    return best.select(*urls.columns, "best.rule", "best.verdict")


def log_ratios(windows: DataFrame) -> DataFrame:
    """For each character with its context, the log of its probability in allowed over blocked URLs.

    ``windows`` has ``gram``, the context and the character, and ``label``: ``allow``, ``block`` or null
    for what only needs a value.
    """
    longest = stored(
        windows.groupBy("gram").agg(
            F.count_if(F.col("label") == "allow").alias("allow"), F.count_if(F.col("label") == "block").alias("block")
        ),
        "url_grams",
    )
    by_size = [longest]
    for _ in range(ORDER):
        shorter = by_size[-1].groupBy(F.expr("substring(gram, 2)").alias("gram"))
        by_size.append(shorter.agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")))
    # Below single characters lies an even spread over all of them.
    even = F.lit(1.0 / max(1, by_size[-1].count()))
    estimate = None
    for counts in reversed(by_size):
        context = F.expr("substring(gram, 1, length(gram) - 1)")
        contexts = counts.groupBy(context.alias("context")).agg(
            F.sum("allow").alias("all_allow"), F.sum("block").alias("all_block")
        )
        joined = counts.withColumns({"context": context, "shorter": F.expr("substring(gram, 2)")}).join(contexts, "context")
        if estimate is None:
            joined = joined.withColumns({"p_allow": even, "p_block": even})
        else:
            joined = joined.join(estimate.withColumnRenamed("gram", "shorter"), "shorter")
        smoothed = "(({0} + {1} * p_{0}) / (all_{0} + {1})) as p_{0}"
        estimate = stored(
            joined.selectExpr("gram", *[smoothed.format(x, SMOOTHING) for x in ("allow", "block")]), "url_model"
        )
    return estimate.select("gram", F.log(F.col("p_allow") / F.col("p_block")).alias("ratio"))


def filter_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """A verdict for every URL: ``page_id, host, path, rule, verdict, score``.

    ``pages`` needs ``page_id`` and ``url``, other columns are ignored. ``rules`` has ``rule`` (host and
    start of the path, like ``example.com/news/``) and ``verdict`` (``allow`` or ``block``); the longest
    rule that fits decides. Elsewhere ``rule`` is null and ``score``, the mean log-likelihood ratio per
    character, decides: ``allow`` from the calibrated threshold on. A URL without characters after
    ``://`` scores 0. If the rules decide no URL one way, the threshold is 0. Repeated rows give one.
    """
    rest, host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", rest.alias("rest"), host.alias("host"), path.alias("path"))
    judged = stored(apply_rules(urls, rules), "url_rules")

    held_out = F.pmod(F.xxhash64("page_id"), F.lit(HELD_OUT)) == 0
    padded = F.concat(F.lit(START * ORDER), "rest")
    each = F.transform(F.sequence(F.lit(1), F.length("rest")), lambda i: F.substring(padded, i, F.lit(ORDER + 1)))
    label = F.when(~held_out, F.col("verdict")).alias("label")
    windows = judged.where("rest <> ''").select("page_id", label, F.explode(each).alias("gram"))
    scores = windows.join(log_ratios(windows), "gram").groupBy("page_id").agg(F.avg("ratio").alias("score"))
    scored = stored(judged.join(scores, "page_id", "left").fillna(0.0, ["score"]), "url_scores")

    spread = scored.where(held_out & F.col("verdict").isNotNull()).groupBy("verdict")
    known = {r["verdict"]: r for r in spread.agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("sd")).collect()}
    threshold = 0.0
    if {"allow", "block"} <= set(known):
        good, bad = known["allow"], known["block"]
        width = good["sd"] + bad["sd"]
        # As many standard deviations from one mean as from the other.
        share = good["sd"] / width if width else 0.5
        threshold = good["mean"] + (bad["mean"] - good["mean"]) * share
    verdict = F.coalesce("verdict", F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
