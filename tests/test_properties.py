"""Property tests: generated inputs checked against plain Python."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions.labels import category_label
from starmart.operators.keys import add_surrogate_key

# letters with and without case, digits, punctuation, accents, sharp s, spaces and underscores
ALPHABET = "abcXYZ_ 09'/-éÉçÇãõßÄö中"

names = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(names)
def test_label_equals_python_title(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(category_label(F.col("s"))).collect()]
    assert got == ["N/A" if v == "" else v.replace("_", " ").title() for v in values]


rows = st.lists(
    st.tuples(st.one_of(st.none(), st.text(alphabet="abAB ", max_size=3)), st.one_of(st.none(), st.integers(-3, 3))),
    max_size=60,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows, st.integers(1, 5))
def test_keys_follow_sorted_grain(spark, data, parts):
    distinct = sorted(set(data), key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0))
    df = spark.createDataFrame(data, "a string, b int").distinct().repartition(parts)
    keyed = sorted((r.key, r.a, r.b) for r in add_surrogate_key(df, "key", ["a", "b"]).collect())
    assert [(a, b) for _, a, b in keyed] == distinct
    assert [k for k, _, _ in keyed] == list(range(1, len(distinct) + 1))


def _python_wallclock(text):
    import datetime as dt
    import re

    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


stamps = st.builds(
    lambda y, mo, d, h, mi, s, sep, tail: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{tail}",
    st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
    st.integers(0, 61), st.integers(0, 61), st.sampled_from([" ", "T", "  "]), st.sampled_from(["", "", "Z", " "]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(stamps, st.none(), st.just("")), min_size=1, max_size=80))
def test_wallclock_parsing_equals_strict_strptime(spark, texts):
    from starmart.functions.timestamps import parse_wallclock

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_wallclock(F.col("s"))).collect()]
    assert got == [_python_wallclock(t) for t in texts]
