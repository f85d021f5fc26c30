"""Display labels in scripts beyond Latin, against Python's title case."""

from starmart.functions.labels import title_case


def test_title_case_equals_python_in_every_script(spark):
    words = ["garden tools", "3d print", "men's wear", "straße ß", "ქართული ენა", "ΕΛΛΗΝΙΚΆ ᾳδης", "ǆep ǉudi ǌ", "éCLAIR été", "ФОТО и видео", "ﬁn"]
    table = spark.createDataFrame([(w,) for w in words], "w string")
    assert {r.w: r.t for r in table.select("w", title_case(table.w).alias("t")).collect()} == {w: w.title() for w in words}
