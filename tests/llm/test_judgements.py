"""Classifiers, personal data and URL verdicts on made-up rows."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from surgeline.llm.host_reputation import Rule, host_reputation, judge_urls
from surgeline.llm.personal_data import apart_from, personal_data
from surgeline.llm.quality_network import ByteConvNet, quality_scores
from surgeline.llm.toxicity import ToxicityClassifier, toxicity_scores, without_toxic

WORDS = "the river runs past old stone houses while people walk home and talk about rain".split()


def _prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def _accuracy(model, rows):
    return sum((model.score(t.encode()) >= 0.7) == bool(y) for t, y in rows) / len(rows)


def test_quality_network_learns_noise_and_repetition():
    rng = random.Random(1)

    def row():
        good = rng.random() < 0.6
        noise = rng.choice(["".join(w + rng.choice(["###", "%%%"]) for w in rng.choices(WORDS, k=60)), "rain " * 90])
        return (_prose(rng, rng.randint(30, 200)) if good else _prose(rng, 20) + noise), int(good)

    rows = [row() for _ in range(260)]
    model = ByteConvNet().fit([t.encode() for t, _ in rows[:200]], [y for _, y in rows[:200]])
    assert _accuracy(model, rows[200:]) > 0.95


def test_quality_covers_the_end_of_a_long_text():
    model = ByteConvNet()
    text = b"plain words " * 30_000
    assert (model.pooled(text + b"#" * 300) != model.pooled(text + b"p" * 300)).any()


def test_quality_learns_from_the_end_of_a_long_text():
    start = b"plain words " * 11_500  # made-up texts that differ only after 138 kB
    texts = [start + (b"#%" * 150 if bad else b"calm talk " * 30) for bad in (0, 1) * 4]
    model = ByteConvNet().fit(texts, [1, 0] * 4, epochs=15, batch=2)
    assert model.score(texts[0]) > 0.7 > model.score(texts[1])


def _toxic_rows(rng, n):
    # made-up insults, some of which only the labels can teach
    insults = ["idiot", "stupid", "moron", "blorkface", "blorkhead"]
    rows = []
    for _ in range(n):
        words, toxic = rng.choices(WORDS, k=rng.randint(10, 80)), rng.random() < 0.3
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((" ".join(words), int(toxic)))
    return rows


def test_toxicity_on_held_out_and_odd_rows(spark):
    rows = _toxic_rows(random.Random(2), 500)
    model = ToxicityClassifier().fit([t.encode() for t, _ in rows[:350]], [y for _, y in rows[:350]])
    assert _accuracy(model, rows[350:]) > 0.95
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (3, "you stupid idiot moron idiot stupid blorkhead", 0.5), (3, "the rain", 0.5)],
                                 "doc_id long, text string, score double")
    assert sorted(r["doc_id"] for r in without_toxic(docs, model).collect()) == [1, 2, 3]
    assert toxicity_scores(docs, model).count() == quality_scores(docs, ByteConvNet()).count() == 4
    assert toxicity_scores(docs.limit(0), model).count() == 0


def test_classifiers_without_training_rows():
    assert 0 <= ToxicityClassifier().fit([], []).score(b"text") <= 1
    assert 0 <= ByteConvNet().fit([], []).score(b"") <= 1


def test_personal_data_equals_plain_patterns(spark):
    # made-up addresses and numbers
    texts = [None, "", "a@b.c_d@e.f.g x@y %@-.-", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4", "é漢 a@b.co 4111 1111 1111 1111 +1 (974) 555-3436",
             "+1+12345678 9", "4111-1111-1111-1112", "a@b" + ".c" * 20_000, "1 " * 20_000]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
             "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def right(kind, value):
        digits = [int(c) for c in value if c.isdigit() and c.isascii()]
        luhn = sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
                "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]

    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, certain string")
    for row in personal_data(docs).collect():
        text = texts[row["doc_id"]] or ""
        expected = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text) if right(k, m[0])]
        assert [(s["kind"], s["start"], s["end"]) for s in row["certain"]] == expected
    assert personal_data(docs.limit(0)).count() == 0


def test_spans_of_a_text_full_of_numbers(spark):
    # made-up numbers and addresses; the work must not grow with the square of their count
    text = " ".join(f"{k:07}" if k % 2 else f"x{k}@y.z" for k in range(100_000))
    began = time.monotonic()
    row = personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert time.monotonic() - began < 60
    assert [(s["start"], s["end"]) for s in row["certain"]] == [m.span() for m in re.finditer(r"x\d+@y\.z", text)]


def test_spans_apart_from_others(spark):
    rng = random.Random(5)
    span = lambda: (lambda at: (at, at + rng.randint(1, 9)))(rng.randint(0, 3000))
    rows = [([span() for _ in range(n)], [span() for _ in range(m)]) for n, m in ((0, 0), (0, 3), (5, 0), (300, 200), (600, 40))]
    kind = "array<struct<start:int,end:int>>"
    got = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], f"k int, spans {kind}, taken {kind}").select("k", apart_from(F.col("spans"), F.col("taken")).alias("free"))
    for row in got.collect():
        spans, taken = rows[row["k"]]
        assert [tuple(s) for s in row["free"]] == [s for s in spans if not any(t[0] < s[1] and s[0] < t[1] for t in taken)]


def test_secrets_are_added(spark):
    rng = random.Random(3)
    secret = lambda: "".join(rng.choices("0123456789abcdef", k=40))  # made-up keys
    texts = [f'the token = "{secret()}" ends' if k % 2 else "part number ABCDEFGHIJKLM1 here" for k in range(60)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"] % 2 for r in personal_data(docs).where("size(added) > 0").collect()} == {1}


def test_short_and_grouped_numbers_are_added(spark):
    # made-up numbers and keys
    personal = ["his ssn is 123-45-6789", "passport no. C01X00T47", "IBAN: GB82 WEST 1234 5698 7654 32", 'key = "' + "0a1b2c3d4e" * 20 + '"']
    plain = ["we sold 1234567 of them", "flight AB123456 left", "part 123456789 is blue"]
    docs = spark.createDataFrame([*enumerate(personal + plain * 40)], "doc_id long, text string")
    got = {r["doc_id"]: [s["value"] for s in r["added"]] for r in personal_data(docs).where("size(added) > 0").collect()}
    assert got == {0: ["123-45-6789"], 1: ["C01X00T47"], 2: ["GB82 WEST 1234 5698 7654 32"], 3: ["0a1b2c3d4e" * 20]}


def test_sites_under_a_suffix_of_several_labels_are_apart(spark):
    outcomes = spark.createDataFrame([("www.bad.co.uk", 1)] * 60 + [(f"www.good{k}.co.uk", 0) for k in range(300)], "host string, bad int")
    hosts = ["new.bad.co.uk", "new.good1.co.uk", "other.co.uk", "co.uk", "a.b.c.kawasaki.jp", "x.city.kawasaki.jp", "a.b.ck", "a.www.ck", "a.b.com"]
    pages = spark.createDataFrame([(h, f"http://{h}/") for h in hosts], "page_id string, url string")
    got = {r["page_id"]: r["verdict"] for r in judge_urls(pages, outcomes, []).collect()}
    assert got == {h: "block" if h == "new.bad.co.uk" else "allow" for h in hosts}
    names = host_reputation(spark.createDataFrame([(h, 0) for h in hosts], "host string, bad int")).where("level = 'domain'")
    assert {r["name"] for r in names.collect()} == {"bad.co.uk", "good1.co.uk", "other.co.uk", "co.uk", "b.c.kawasaki.jp", "city.kawasaki.jp",
                                                    "a.b.ck", "www.ck", "b.com"}


def test_url_rules_and_reputation(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("allow", "com", "/fr/")]
    outcomes = spark.createDataFrame([("bad.site.net", 1)] * 60 + [("good.site.net", 0)] * 60 + [("one.site.net", 1), (None, 1)], "host string, bad int")
    urls = [None, "no scheme", "http://A.Example.ORG/es/1?x#y", "http://example.org", "https://notexample.org/es/", "x://b.com/fr/?q",
            "http://bad.site.net/1", "http://good.site.net/1", "http://new.other.tv/"]
    pages = spark.createDataFrame([(i, u, "allow") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, outcomes, rules).collect()}
    assert got == {0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("a.example.org", "/es/1", "example.org/es/", "block"),
                   3: ("example.org", "", None, "allow"), 4: ("notexample.org", "/es/", "org/", "allow"), 5: ("b.com", "/fr/", "com/fr/", "allow"),
                   6: ("bad.site.net", "/1", None, "block"), 7: ("good.site.net", "/1", None, "allow"), 8: ("new.other.tv", "/", None, "allow")}
    rate = {r["name"]: r["rate"] for r in host_reputation(outcomes).where("level = 'host'").collect()}
    assert rate["good.site.net"] < rate["one.site.net"] < rate["bad.site.net"]  # one bad page alone proves little
    assert judge_urls(pages, outcomes.limit(0), []).where("verdict = 'allow'").count() == len(urls)
