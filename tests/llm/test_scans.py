"""Secrets, personal data, languages, URLs and recurring lines."""

import base64
import gzip
import re
import time
from urllib.parse import quote

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from starmart.llm import secret_scan
from starmart.llm.jobs import held_out
from starmart.llm.language_id import drop_unknown_languages, identify, letters, train
from starmart.llm.line_templates import drop_recurring_lines
from starmart.llm.personal_data import personal_spans, recognised
from starmart.llm.secret_scan import find_secrets, secret_spans
from starmart.llm.url_filter import filter_urls

# All credentials and personal data here are made up for the tests.
SECRET = "password=abcdefghijkl1234"


def _spans(rows, column):
    return {r["doc_id"]: [tuple(s) for s in r[column]] for r in rows}


def _plain_secrets(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", *m.span()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


@pytest.mark.parametrize("name", ["mixed", "odd_documents", "nothing"])
def test_plain_secrets_equal_the_patterns(request, name):
    docs = request.getfixturevalue(name)
    rows = secret_spans(docs).collect()
    assert _spans(rows, "base") == {r["doc_id"]: _plain_secrets(r["text"] or "") for r in docs.collect()}
    assert all(set(r["base"]) <= set(r["spans"]) for r in rows)


def test_a_short_match_hides_what_starts_inside_it():
    assert find_secrets("token=secret: abcdefghijklmnop")[0] == []


@pytest.mark.parametrize(
    "hidden",
    [
        quote(SECRET, safe="").replace("p", "%70", 1),
        "".join(f"\\u{ord(c):04x}" for c in SECRET),
        base64.b64encode(SECRET.encode()).decode(),
        base64.b64encode(gzip.compress(SECRET.encode())).decode(),
        base64.b64encode(base64.b64encode(gzip.compress(quote(SECRET).encode()))).decode(),
    ],
)
def test_secrets_under_layers_map_to_the_text(hidden):
    text = f"see é {hidden} end"
    spans = [text[a:b] for kind, a, b in find_secrets(text)[1] if kind == "assign"]
    assert spans and all(s in hidden for s in spans)


@pytest.mark.parametrize("before", ["\u00a0", "\u3000", "\ufeff", "\u200b", "\f", "\x1b[1m", "\0"])
def test_any_character_may_stand_in_a_layer(before):
    hidden = base64.b64encode(f"{before} {SECRET}".encode()).decode()
    assert find_secrets(hidden)[1] == [("assign", 0, len(hidden))]


@pytest.mark.parametrize("encoding", ["utf-16", "utf-16-le", "utf-16-be"])
def test_secrets_in_utf_16(encoding):
    hidden = base64.b64encode(f"é {SECRET}".encode(encoding)).decode()
    assert ("assign", 0, len(hidden)) in find_secrets(hidden)[1]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize("around", [("", ""), ("key: ", "\n"), ("a-line-of-24-characters-\n", "\nend of it")])
def test_wrapped_base64_is_read_as_one(pack, around):
    noise = "".join(chr(97 + i * i * 7 % 26) + chr(65 + i * 11 % 23) for i in range(60))
    hidden = base64.encodebytes(pack(f"{noise[:50]} {SECRET} {noise}".encode())).decode().rstrip("\n")
    text = around[0] + hidden + around[1]
    spans = [text[a:b] for kind, a, b in find_secrets(text)[1] if kind == "assign"]
    assert "\n" in hidden and hidden in spans


def test_a_layer_that_decodes_to_itself_ends():
    assert find_secrets("%25" * 1000)[1] == []


def _luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def _plain_personal(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(k, *m.span()) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m)]


@pytest.mark.parametrize("name", ["mixed", "odd_documents", "nothing"])
def test_certain_personal_data_equals_the_patterns(request, name):
    docs = request.getfixturevalue(name)
    rows = personal_spans(docs).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect() if len(r["text"] or "") < 40_000}
    found = _spans(rows, "base")
    assert {d: found[d] for d in texts} == {d: _plain_personal(t) for d, t in texts.items()}
    assert all(set(r["base"]) <= set(r["spans"]) for r in rows)


def test_odd_personal_data(spark):
    texts = [
        "a@b.c_d@e.f x@y z@@w.v 😀 q@r.s.t. .a@b-.c-", "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.00255 1.2.3",
        "4111 1111 1111 1111 4111-1111-1111-1112 41111111111111111111111 5 4 3", "+1 (415) 555-0100 +1234567 ++49 30 1234567.",
        "1.1.1.1@x.yz +4111111111111111", "9" * 3000 + " " + "a." * 3000 + "@b.c",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert _spans(personal_spans(docs).collect(), "base") == {i: _plain_personal(t) for i, t in enumerate(texts)}


def test_disguised_personal_data_is_added(spark):
    texts, names = [], ["anna", "ben.li", "carla", "d.ortiz", "eve", "sales", "info"]
    for i in range(300):
        texts.append(f"You can call us on +49 30 {1000000 + i * 7919} from nine, or write to {names[i % 7]}@{names[i % 3][0]}mail.example.org today.")
        texts.append(f"Lot {10**11 + i * 104729} was packed, and {i}.{10**9 + i * 31} units/{10**8 + i} remain.")
    hidden = {len(texts): ("You can call us on ", "49 30 7654321", " from nine."), len(texts) + 1: ("Or write to ", "anna [at] mail [dot] example [dot] org", " today.")}
    texts += map("".join, hidden.values())
    rows = personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    base, spans = _spans(rows, "base"), _spans(rows, "spans")
    added = {d: [texts[d][a:b] for _, a, b in spans[d]] for d in spans if spans[d] != base[d]}
    assert added == {d: [parts[1]] for d, parts in hidden.items()}


def test_languages_are_recognised_on_unseen_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = identify(docs, train(docs.where(~held_out()), 200)).join(docs, "doc_id").where(held_out())
    right, every, accepted = found.agg(F.count_if(F.col("lang_pred") == F.col("lang")), F.count("*"), F.count_if("accepted")).first()
    assert right >= 0.95 * every and accepted >= 0.99 * every


UNLEARNED = [
    "Tämä on suomenkielinen kirjoitus, joka kertoo säästä, kaupungin kaduista ja siitä, miten ihmiset viettävät iltojaan kotona.",
    "To jest dłuższe zdanie po polsku, które opowiada o pogodzie w mieście i o tym, jak ludzie spędzają wieczory w domu.",
    "Bu cümle Türkçe yazılmıştır ve şehirdeki hava durumunu, sokakları ve insanların akşamları evde ne yaptığını anlatır.",
    "Это предложение написано по-русски и рассказывает о погоде в городе.",
    "qxzv wkjh pqtr zzxw vbnk qqpl xkcd wjzq hgkx vvqz jjwx kzqp xwvt qzkj hhxv",
]


def test_languages_never_learned_are_rejected(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = train(docs, 200)
    unlearned = spark.createDataFrame(list(enumerate(UNLEARNED)), "doc_id long, text string")
    assert identify(unlearned, model).where("accepted").count() == 0
    assert identify(docs, model).where("not accepted and lang_pred <> 'und'").count() == 0


def test_texts_without_letters_have_no_language(mixed, nothing):
    rows = {r["doc_id"]: r for r in identify(mixed, train(mixed)).collect()}
    assert {d for d, r in rows.items() if r["lang_pred"] == "und"} == {0, 1, 2}
    assert all(0 <= r["score"] <= 1 for r in rows.values()) and not rows[0]["accepted"]
    assert train(nothing) is None
    assert {r["lang_pred"] for r in identify(mixed, None).collect()} == {"und"}


def test_each_row_is_kept_for_its_own_text(spark, documents):
    rows = [(7, "the house on the hill and the river"), (7, "123 456"), (None, None), (None, "the house of the king"), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_unknown_languages(docs, train(documents, 100))
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[3]}


URLS = [
    None, "", "no scheme", "http://a.net/x", "http://a.net", "https://WWW.Example.NET/en/1?q=/de/", "ftp://example.com/de/#x",
    "http://notexample.com/de/", "http://a.org/fr/x", "http://net/", "x://y://z/", "http://example.com/en/1", "http://" + "a." * 3000 + "net/",
]


def test_longest_rule_decides(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    table = spark.createDataFrame(list(rules.items()), "rule string, verdict string")
    rows = {r["page_id"]: r for r in filter_urls(pages, table).collect()}
    for i, url in enumerate(URLS):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match("[^/?#]*", rest)[0]
        path, host = re.match("[^?#]*", rest[len(host) :])[0], host.lower()
        fits = [r for r in rules if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
        rule = max(fits, key=len, default=None)
        assert (rows[i]["host"], rows[i]["path"], rows[i]["rule"]) == (host, path, rule)
        assert rows[i]["verdict"] == rules.get(rule, rows[i]["verdict"]) and rows[i]["verdict"] in ("allow", "block")
    assert filter_urls(pages.limit(0), table).count() == 0


def test_recurring_lines_with_variable_fields_go(spark, mixed, nothing):
    texts = [
        "Page 17 of this fine report\nonly here and nowhere else", "a new line of its own\nPage 9 of this fine report",
        "one two three four five six seven eight nine ten", "one two three four five six seven OTHER nine ten", "so it\nso it",
        "one two three four but then all that follows differs", None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in drop_recurring_lines(docs).collect()}
    assert rows[0]["text"] == texts[0] and rows[1]["text"] == "a new line of its own"
    assert (rows[1]["n_lines"], rows[1]["n_dropped"]) == (2, 1)
    assert [rows[i]["text"] for i in (4, 5, 6)] == texts[4:]
    assert drop_recurring_lines(mixed).count() == mixed.count() and drop_recurring_lines(nothing).count() == 0


def _left(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in drop_recurring_lines(docs).orderBy("doc_id").collect()]


def test_two_unlike_lines_of_one_beginning_stay(spark):
    texts = ["one two three four cats sleep all day long", "one two three four ships leave before the storm"]
    assert _left(spark, texts) == texts


def test_a_beginning_may_lead_to_several_templates(spark):
    ends = ["cats sleep all day {} long", "ships leave before the {} storm", "bread needs some more {} salt"]
    texts = [f"one two three four {end.format(word)}" for end in ends for word in ("red", "blue", "green")]
    assert [i for i, text in enumerate(_left(spark, texts)) if text] == [0, 3, 6]


def test_many_lines_of_one_beginning_are_placed_as_if_in_turn(spark, monkeypatch):
    kinds = [[f"{kind}{chr(97 + i)}" for i in range(8)] for kind in "pqrstuvw"]
    texts = [" ".join(["one two three four", *kind[:i], "other" + chr(97 + n), *kind[i + 1 :]]) for kind in kinds for i in range(8) for n in range(3)]
    whole = _left(spark, texts)
    monkeypatch.setattr("starmart.llm.line_templates.FIRST", 5)
    assert _left(spark, texts) == whole and 8 <= sum(map(bool, whole)) < len(texts) / 2


def test_rows_of_numbers_recur_only_as_exact_copies(spark):
    texts = ["1.5 2.5 3.5\n| 1 | 2 | 3 |", "7 8 9\n| 4 | 5 | 6 |", "7 8 9\n10 kg 11 12"]
    assert _left(spark, texts) == [*texts[:2], "10 kg 11 12"]


def test_short_lines_and_scripts_without_spaces_recur(spark):
    texts = ["Home\n版权所有不得转载\n第3章欢迎来到我们的网站\n", "Home\n\nnew\n版权所有不得转载\n第12章欢迎来到我们的网站\n", "今天天气很好我们去公园"]
    assert _left(spark, texts) == [texts[0], "\nnew\n", texts[2]]


def test_secrets_in_other_wrappings(monkeypatch):
    zipped = gzip.compress(b"nothing here") + gzip.compress(SECRET.encode())
    escaped = "".join(f"%{b:02X}" if not chr(b).isalnum() or b > 127 else chr(b) for b in gzip.compress(SECRET.encode()))
    hidden = [
        base64.b64encode(f"café {SECRET}".encode("latin-1")).decode(), base64.b64encode(zipped).decode(),
        base64.b64encode(gzip.compress(f"café {SECRET}".encode("latin-1"))).decode(), escaped,
    ]
    for text in hidden:
        assert find_secrets(f"x {text} y")[1] == [("assign", 2, 2 + len(text))], text
    monkeypatch.setattr(secret_scan, "LAYER_BYTES", 5000)
    monkeypatch.setattr(secret_scan, "OVERLAP", 500)
    for at in (4990, 5000, 20_000, 99_000):
        text = base64.b64encode(gzip.compress(b"." * at + SECRET.encode() + b"." * (100_000 - at))).decode()
        assert ("assign", 0, len(text)) in find_secrets(text)[1], at


def test_long_chains_of_escapes_are_quick():
    start = time.time()
    for chain in ("%" + "25" * 400_000 + "6b", "\\" + "x5c" * 300_000 + "x6b"):
        assert ("assign", 0, len(chain) + 23) in find_secrets(f"to{chain}en=abcdefghijklmnopqr")[1]
    assert time.time() - start < 20


@pytest.mark.parametrize(("text", "letters_in_it"), [("\U0001fa70 \U0001f600", False), ("\U00010330\U00010331", True), ("\U00020000", True), ("\U00020020", True)])
def test_letters_beyond_sixteen_bits(text, letters_in_it):
    assert bool((letters(text) != 32).any()) == letters_in_it


def test_trees_learn_from_all_rows(spark, monkeypatch):
    # Numbers and their surroundings are made up for the test.
    rows = spark.range(60_000).selectExpr(
        "id as doc_id", "0L as start", "13L as end", "if(id % 2 = 0, '030 555 01 23', '1234567890123') as value",
        "if(id % 2 = 0, 'call ', 'part_') as before", "'' as after", "cast(1 - id % 2 as int) as label",
    )
    learnt, fit = [], GBTClassifier.fit
    monkeypatch.setattr(GBTClassifier, "fit", lambda self, known: learnt.append(known.count()) or fit(self, known))
    recognised(rows)
    assert learnt[0] == rows.where("pmod(xxhash64(doc_id, start), 4) <> 0").count()
