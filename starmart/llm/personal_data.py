"""Find personal data: exact formats, and what boosted trees recognise beside them.

Four formats are certain by their form and checks: e-mail addresses, IP addresses, payment card
numbers with a right check digit, and international phone numbers. Wider generators propose everything
that might be such data: long groups of digits and addresses spelled out to escape detection.
Gradient-boosted trees tell which of them are. Their examples are the certain spans, rewritten where they
stand into forms that no exact format covers: phone numbers without plus, addresses spelled out, card
numbers with other separators. The proposals themselves may or may not be personal data. First trees find
those that are unlike the examples; second trees learn to tell examples from these, and a threshold is
calibrated on rows kept apart. Proposals are added when their probability reaches it.

Everything runs as DataFrame expressions on the JVM, in one pass over the texts. The patterns use
possessive quantifiers and start only where a run of their characters starts, so that their time stays
in proportion to a text's length.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import stored

KINDS = ("email", "ip", "card", "phone")
_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"(?<![0-9])[0-9](?:[\x20()./-]{0,2}[0-9]){7,}+"
SPELLED = rf"(?<!{_LOCAL}){_LOCAL}++\x20?[(\[]at[)\]]\x20?{_LABEL}++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?{_LABEL}++)++"

PRECISION = 0.99
AROUND = 24  # characters of context on either side
HINTS = r"(?i)phone|tel|call|mobile|fax|card|visa|account|mail|contact|addr"
FEATURES = {
    "digits": "length(regexp_replace(value, '[^0-9]', ''))",
    "length": "length(value)",
    "groups": "size(split(value, '[^0-9]+'))",
    "dots": "length(value) - length(replace(value, '.', ''))",
    "dashes": "length(value) - length(replace(value, '-', ''))",
    "spaces": "length(value) - length(replace(value, ' ', ''))",
    "brackets": "length(value) - length(translate(value, '()[]', ''))",
    "letters": "cast(value rlike '[A-Za-z]' as int)",
    "plus_before": "cast(before rlike '[+] ?[(]?$' as int)",
    "joined_before": "cast(before rlike '[A-Za-z0-9_/.:-]$' as int)",
    "joined_after": "cast(after rlike '^[A-Za-z0-9_/:-]' as int)",
    "hint_before": f"cast(before rlike '{HINTS}' as int)",
    "digit_near": "cast(concat(before, after) rlike '[0-9]' as int)",
}


def _found(text: Column, pattern: str, possible: Column) -> Column:
    return F.when(possible, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))


def _spans(found: str, pattern: str) -> Column:
    """The matches in column ``found`` with their places, from the lengths of the text between them."""
    between = F.transform(F.split("text", pattern), F.length)
    lengths = F.zip_with(between, F.col(found), lambda gap, match: F.struct(gap.alias("gap"), F.length(match).alias("own")))
    ends = F.aggregate(
        F.slice(lengths, F.lit(1), F.size(found)),
        F.array(F.lit(0)),
        lambda ends, x: F.concat(ends, F.array(F.element_at(ends, -1) + x["gap"] + x["own"])),
    )
    spans = F.zip_with(
        F.col(found),
        F.slice(ends, F.lit(2), F.size(found)),
        lambda match, end: F.struct(
            (end - F.length(match)).cast("long").alias("start"), end.cast("long").alias("end"), match.alias("value")
        ),
    )
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast("array<struct<start:long,end:long,value:string>>"))


def passes_luhn(digits: Column) -> Column:
    """Whether a number of at most 20 digits ends with its right check digit."""
    doubled = F.translate(F.lpad(digits, 20, "0"), "0123456789", "0246813579")
    plain = F.lpad(digits, 20, "0")
    total = sum((F.substring(doubled if i % 2 else plain, i, 1).cast("int") for i in range(1, 21)), F.lit(0))
    return total % 10 == 0


def _certain(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|)"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _rewritten(kind: str, value: Column) -> Column:
    """A certain span in one of the forms that only the wider generators find."""
    way = F.pmod(F.xxhash64(value), F.lit(4))
    if kind == "email":
        host = F.substring_index(value, "@", -1)
        host = F.when(way % 2 == 0, F.replace(host, F.lit("."), F.lit(" [dot] "))).otherwise(host)
        return F.concat(F.substring_index(value, "@", 1), F.when(way < 2, " [at] ").otherwise("(at)"), host)
    if kind == "phone":  # some also without the country's code
        national = F.regexp_replace(value, r"^\+[0-9]{1,3}[\x20().-]+", "")
        return F.regexp_replace(F.when(way % 2 == 0, national).otherwise(value), r"^\+", "")
    return F.translate(value, " -", "..")


def _candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, the certain spans of each kind, and examples and proposed spans with their surroundings."""
    text = F.coalesce("text", F.lit(""))
    has = lambda part: F.contains(F.col("text"), F.lit(part))
    digits = F.col("text").rlike("[0-9]{2}|[0-9][^0-9][0-9]")
    rules = {
        "email": (EMAIL, has("@")),
        "ip": (IP, digits & has(".")),
        "card": (CARD, digits),
        "phone": (PHONE, has("+")),
        "number": (NUMBER, digits),
        "spelled": (SPELLED, has("at)") | has("at]")),
    }
    rows = docs.select("doc_id", text.alias("text"))
    rows = rows.select("*", *[_found(F.col("text"), p, possible).alias(k) for k, (p, possible) in rules.items()])
    rows = rows.select("doc_id", "text", *[_spans(k, p).alias(k) for k, (p, _) in rules.items()])

    def certain(kind: str) -> Column:
        return F.filter(kind, lambda s: _certain(kind, s["value"])).alias(kind)

    def surrounded(s: Column, value: Column) -> Column:
        first = F.greatest(F.lit(0), s["start"] - AROUND)
        before = F.substring("text", (first + 1).cast("int"), (s["start"] - first).cast("int"))
        after = F.substring("text", (s["end"] + 1).cast("int"), F.lit(AROUND))
        return F.struct(s["start"], s["end"], value.alias("value"), before.alias("before"), after.alias("after"))

    def examples(kind: str) -> Column:
        return F.transform(certain(kind), lambda s: surrounded(s, _rewritten(kind, s["value"])))

    proposed = F.transform(F.concat("number", "spelled"), lambda s: surrounded(s, s["value"]))
    shown = F.concat(*map(examples, ("email", "card", "phone")))
    return rows.select("doc_id", *map(certain, KINDS), proposed.alias("proposed"), shown.alias("examples"))


def recognised(proposed: DataFrame) -> DataFrame | None:
    """The proposals that the trees take for personal data.

    ``proposed`` has ``doc_id, start, end, value, before, after`` and ``label``, 1 for examples and 0 for
    proposals. The trees learn from three quarters of all rows; the threshold comes from all others. None if
    only one label occurs, if all proposals are like the examples, or if no threshold reaches ``PRECISION``
    on the rows kept apart.
    """
    counts = {r["label"]: r["count"] for r in proposed.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    rows = proposed.withColumns({k: F.expr(v).cast("double") for k, v in FEATURES.items()})
    rows = rows.withColumn("checked", _certain("card", F.col("value")).cast("double"))
    rows = VectorAssembler(inputCols=[*FEATURES, "checked"], outputCol="features").transform(rows)
    weight = F.when(F.col("label") == 1, 1.0).otherwise(counts[1] / counts[0])  # both labels weigh the same
    apart = F.pmod(F.xxhash64("doc_id", "start"), F.lit(4)) == 0
    known = stored(rows.select("features", "label", weight.alias("weight"), apart.alias("apart")), "personal_data_known")
    both = lambda rows: rows.select("apart", "label").distinct().count() == 4
    if not both(known):
        return None
    # A few proposals that are personal data must not get a leaf of their own.
    trees = GBTClassifier(maxIter=10, maxDepth=3, maxBins=32, minInstancesPerNode=10, seed=7, weightCol="weight")
    probability = vector_to_array("probability")[1]
    first = trees.fit(known.where(~F.col("apart")))
    unlike = first.transform(known).where((F.col("label") == 1) | (probability < 0.5))
    known = stored(unlike.select("features", "label", "weight", "apart"), "personal_data_told_apart")
    if not both(known):
        return None
    model = trees.fit(known.where(~F.col("apart")))
    bins = model.transform(known.where("apart")).groupBy(F.floor(probability * 100).alias("bin")).agg(
        F.sum("label").alias("right"), F.count("*").alias("all")
    )
    right = every = 0
    threshold = None
    bins = sorted(bins.collect(), key=lambda r: -r["bin"])  # at most 101 rows
    for row, after in zip(bins, [*(r["bin"] for r in bins[1:]), 0]):
        right, every = right + row["right"], every + row["all"]
        if right >= PRECISION * every:
            threshold = (row["bin"] + after) / 200  # half way to what was seen next
    if threshold is None:
        return None
    scored = model.transform(rows.where("label = 0 and (digits < 16 or letters = 1 or checked = 1)"))
    scored = scored.where(probability >= threshold)
    kind = F.when(F.col("letters") == 1, "email").when(F.col("digits") >= 16, "card").otherwise("phone")
    return scored.select("doc_id", kind.alias("kind"), "start", "end")


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the arrays ``base`` and ``spans`` of ``kind, start, end``, one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``base`` has the spans that are
    certain by format, ``spans`` also those that the trees add, both by kind (email, ip, card, phone) and
    start. Positions count code points, the end is exclusive. A null or empty text has none. Rows that
    repeat a ``doc_id`` share what the trees add.
    """
    found = stored(_candidates(docs), "personal_data_candidates")

    def numbered(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(F.lit(KINDS.index(kind)).alias("kind"), s["start"], s["end"]))

    rows = found.select("doc_id", F.concat(*map(numbered, KINDS)).alias("base"), "proposed", "examples")
    covers = F.exists("base", lambda b: (b["start"] < F.col("s.end")) & (b["end"] > F.col("s.start")))
    proposed = rows.select("doc_id", "base", F.explode("proposed").alias("s")).where(~covers)
    examples = rows.select("doc_id", F.explode("examples").alias("s")).where(F.col("s.value").rlike(f"^(?:{NUMBER}|{SPELLED})$"))
    labelled = proposed.select("doc_id", "s.*", F.lit(0).alias("label")).unionAll(examples.select("doc_id", "s.*", F.lit(1)))
    added = recognised(stored(labelled, "personal_data_proposed"))
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    if added is None:
        rows = rows.withColumn("spans", F.col("base"))
    else:
        spans = F.collect_set(F.struct(number.alias("kind"), "start", "end")).alias("added")
        rows = rows.join(added.groupBy("doc_id").agg(spans), "doc_id", "left")
        rows = rows.withColumn("spans", F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(rows.schema["added"].dataType)))))

    def named(spans: str) -> Column:
        names = F.array(*map(F.lit, KINDS))
        one = lambda s: F.struct(F.element_at(names, s["kind"] + 1).alias("kind"), s["start"], s["end"])
        return F.transform(spans, one).alias(spans)

    return rows.select("doc_id", named("base"), named("spans"))
