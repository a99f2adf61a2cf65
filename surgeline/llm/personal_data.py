"""Personal data in texts, found by rules and by weak supervision, in SQL functions throughout.

Emails, IP addresses, payment cards and phone numbers that pass their checks are certain. Other
long runs of letters and digits are candidates: several labelers vote on each (shape, a gazetteer
of words in front, the characters around it, its mix of digits, its first digit). So are short and
grouped numbers, such as those of passports and bank accounts; most are harmless, so they have a
classifier of their own, in which a missing gazetteer word counts against them.
Expectation-maximisation over the counts of all vote patterns estimates how reliable each labeler
is, and a logistic classifier trained on the resulting probabilities decides.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgeline.llm.storage import stored

#: Patterns find the same spans as their plain forms. Possessive repeats and the look-behind keep
#: them linear on very long runs; \G lets a match begin where the last one ended. The card pattern
#: asks for 16 digits at once, so that ordinary numbers are no matches to look at.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATE = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{12,}+"
GROUPED = r"[0-9]{3}(?:-[0-9]{2}-|\x20[0-9]{2}\x20)[0-9]{4}|[A-Z]{2}[0-9]{2}(?:[\x20-][A-Z0-9]{4}){2,7}(?:[\x20-][A-Z0-9]{1,3})?"
NUMBER = r"(?<![A-Za-z0-9])(?:" + GROUPED + r"|(?=[A-Za-z]{0,10}[0-9])[A-Za-z0-9]{6,11})(?![A-Za-z0-9])"
GAZETTEER = ["account", "api", "auth", "card", "iban", "key", "passport", "password", "secret", "ssn", "token"]
CONTEXT = 32  # characters in front of a candidate that the labelers see
BLOCK = 256  # places of spans that are worked out together
SPAN = "struct<kind:string,start:int,end:int,value:string,front:string>"
LABELERS = ["shape", "gazetteer", "assigned", "digits", "issuer"]


def _named(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out only once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def before_each(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of an array's whole numbers, the sum (or other combination) of all before it, 0 for the first.

    Every block of ``BLOCK`` numbers is combined on its own and then moved on by those before it, so
    the work for a long array doesn't grow with the square of its length.
    """
    def add(done: Column, number: Column) -> Column:
        return F.struct(combine(done["total"], number).alias("total"), F.concat(done["before"], F.array(done["total"])).alias("before"))

    def join(done: Column, block: Column) -> Column:
        moved = F.transform(block["before"], lambda number: combine(done["total"], number))
        return F.struct(combine(done["total"], block["total"]).alias("total"), F.concat(done["parts"], F.array(moved)).alias("parts"))

    none = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("before"))
    blocks = _named(numbers, lambda whole: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(whole) - 1, F.lit(0)), F.lit(BLOCK)),
        lambda first: F.aggregate(F.slice(whole, first + 1, BLOCK), none, add)))
    return F.aggregate(blocks, F.struct(F.lit(0).alias("total"), F.array().cast("array<array<int>>").alias("parts")),
                       join, lambda done: F.flatten(done["parts"]))


def found_spans(text: Column, kind: str, pattern: str) -> Column:
    """Matches of ``pattern`` with their places in code points and the characters in front."""
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
                         F.split(text, pattern, -1).alias("gap"))
    pairs = F.filter(pairs, lambda p: p["value"].isNotNull())

    def span(pair: Column, at: Column) -> Column:
        begin = at + F.char_length(pair["gap"])
        return F.struct(F.lit(kind).alias("kind"), begin.alias("start"), (begin + F.char_length(pair["value"])).alias("end"),
                        pair["value"].alias("value"), F.right(pair["gap"], F.lit(CONTEXT)).alias("front"))

    lengths = lambda found: F.transform(found, lambda p: F.char_length(p["gap"]) + F.char_length(p["value"]))
    return _named(pairs, lambda found: F.zip_with(found, before_each(lengths(found), lambda a, b: a + b), span))


def apart_from(spans: Column, taken: Column) -> Column:
    """Those of ``spans`` that overlap none of ``taken``. In order of the places where the former end
    and the latter start, a span is free if nothing taken before it reaches beyond its start."""
    ends = F.transform(spans, lambda s, k: F.struct((s["end"] * 2).alias("place"), F.lit(0).alias("reach"), k.alias("order"), s.alias("span")))
    starts = F.transform(taken, lambda s: F.struct((s["start"] * 2 + 1).alias("place"), s["end"].alias("reach"), F.lit(-1).alias("order"), s.alias("span")))
    marked = _named(F.sort_array(F.concat(ends, starts)), lambda marks: F.zip_with(
        marks, before_each(F.transform(marks, lambda m: m["reach"]), F.greatest),
        lambda m, reach: F.struct(m["order"].alias("order"), (reach <= m["span"]["start"]).alias("free"), m["span"].alias("span"))))
    free = F.sort_array(F.filter(marked, lambda m: (m["order"] >= 0) & m["free"]))
    return F.when(F.size(taken) == 0, spans).otherwise(F.transform(free, lambda m: m["span"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of ``value``, doubled at every second place from the right, sum to a multiple of ten."""
    digits = F.transform(F.filter(F.split(F.reverse(_digits(value)), ""), lambda d: d != ""),
                         lambda d, k: d.cast("int") * (k % 2 + 1))
    return F.aggregate(digits, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _certain(kind: str, value: Column) -> Column:
    n = F.char_length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("bigint") <= 255, F.lit(False))),
        "card": F.when(n.between(16, 19), _luhn(value)).otherwise(False),
        "phone": n.between(8, 15),
    }[kind]


def _checked(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: _certain(kind, s["value"]))


def spans_of(spans: Column, kind: str) -> Column:
    """The spans of one kind."""
    return F.filter(spans, lambda s: s["kind"] == kind)


def certain_spans(text: Column) -> Column:
    """All emails, IP addresses, cards and phone numbers that pass their checks, kind by kind."""
    kinds = []
    for kind, pattern in PATTERNS.items():
        spans = _checked(found_spans(text, kind, pattern), kind)
        sign = {"email": "@", "phone": "+"}.get(kind)
        kinds.append(F.when(F.contains(text, F.lit(sign)), spans).otherwise(F.array().cast(f"array<{SPAN}>")) if sign else spans)
    return F.concat(*kinds)


def _votes(s: Column) -> Column:
    """1 for personal, -1 against, 0 for no opinion, of each labeler in ``LABELERS``."""
    value, front, n = s["value"], F.lower(s["front"]), F.char_length(s["value"])
    digits = F.char_length(_digits(value))
    return F.array(
        F.when(value.rlike("^(?:[0-9]{16}|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$"), 1).otherwise(-1),
        F.when(front.rlike(r"\b(?:" + "|".join(GAZETTEER) + r")\b"), 1).otherwise(0),
        F.when(front.rlike("[=:]\\s*[\"']?$"), 1).otherwise(0),
        F.when(digits == 0, -1).when(digits * 5 >= n, 1).otherwise(0),
        F.when((digits == n) & value.rlike("^[3-6]"), 1).when(digits == n, -1).otherwise(0))


def _number_votes(s: Column) -> Column:
    """The same for short and grouped numbers, on which the last two labelers have no opinion."""
    value, front = s["value"], F.lower(s["front"])
    return F.array(
        F.when(value.rlike(f"^(?:{GROUPED})$"), 1).when(value.rlike("^[A-Z0-9]{9}$"), 0).otherwise(-1),
        F.when(front.rlike(r"\b(?:" + "|".join(GAZETTEER) + r")\b"), 1).otherwise(-1),
        F.when(front.rlike("[=:]\\s*[\"']?$"), 1).otherwise(0), F.lit(0), F.lit(0))


@dataclass(frozen=True)
class SpanClassifier:
    weights: tuple[float, ...]  # of each labeler's vote
    bias: float
    reliabilities: tuple[float, ...]  # share of a labeler's votes that agree with the truth

    def score(self, votes: list[int]) -> float:
        z = self.bias + sum(w * v for w, v in zip(self.weights, votes))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def train_span_classifier(patterns: list[tuple[list[int], int]], rounds: int = 50) -> SpanClassifier:
    """Fit on vote patterns and their counts. Expectation-maximisation starts from the majority
    and estimates each labeler's reliability; the classifier then learns the probabilities."""
    width = len(LABELERS)
    total = sum(n for _, n in patterns)
    truth = [1 / (1 + math.exp(-2.0 * sum(votes))) for votes, _ in patterns]
    reliable = [0.8] * width
    for _ in range(rounds if total else 0):
        prior = (sum(p * n for p, (_, n) in zip(truth, patterns)) + 1) / (total + 2)
        for k in range(width):
            agree = sum(n * (p if votes[k] > 0 else 1 - p) for p, (votes, n) in zip(truth, patterns) if votes[k])
            cast = sum(n for votes, n in patterns if votes[k])
            reliable[k] = min(0.99, max(0.51, (agree + 8) / (cast + 10)))  # better than chance by assumption
        log_odds = [math.log(r / (1 - r)) for r in reliable]
        truth = [1 / (1 + math.exp(-max(-30.0, min(30.0, math.log(prior / (1 - prior)) + sum(w * v for w, v in zip(log_odds, votes))))))
                 for votes, _ in patterns]
    model = SpanClassifier((0.0,) * width, 0.0, tuple(reliable))
    for _ in range(2000 if total else 0):
        errors = [(p - model.score(votes)) * n / total for p, (votes, n) in zip(truth, patterns)]
        steps = [sum(e * votes[k] for e, (votes, _) in zip(errors, patterns)) for k in range(width)]
        model = SpanClassifier(tuple(w + 2 * (s - 1e-4 * w) for w, s in zip(model.weights, steps)), model.bias + 2 * sum(errors), tuple(reliable))
    return model


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every text.

    Returns one row per row of ``docs``: ``doc_id``, ``certain`` (spans found by rule, by kind then
    start) and ``added`` (spans found by the classifier: ``card`` for digits only, else
    ``secret``; none overlaps a certain one). A span has ``kind``, ``start``, ``end`` (code points,
    end exclusive) and ``value``. A null text counts as empty and has no spans. Repeated rows are
    searched each; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = stored(docs.select(F.col(id_col).alias("doc_id"), certain_spans(text).alias("certain"),
                               F.concat(found_spans(text, "secret", CANDIDATE), found_spans(text, "number", NUMBER)).alias("others")),
                   "personal-spans")
    candidates = F.transform(
        apart_from(F.col("others"), F.col("certain")),
        lambda s: F.struct(F.when((s["kind"] == "secret") & s["value"].rlike("^[0-9]+$"), "card").otherwise("secret").alias("kind"),
                           s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
                           (s["kind"] == "number").alias("number"),
                           F.when(s["kind"] == "number", _number_votes(s)).otherwise(_votes(s)).alias("votes")))
    clean = F.transform("certain", lambda s: s.dropFields("front"))
    found = stored(found.select("doc_id", clean.alias("certain"), candidates.alias("candidates")), "personal-votes")
    patterns = found.select(F.explode("candidates").alias("s")).groupBy("s.number", "s.votes").count().collect()
    runs, numbers = (train_span_classifier([(row["votes"], row["count"]) for row in patterns if row["number"] == kind]) for kind in (False, True))
    personal = lambda s, model: sum((s["votes"][k] * w for k, w in enumerate(model.weights)), F.lit(model.bias)) > 0
    accepted = F.filter("candidates", lambda s: F.when(s["number"], personal(s, numbers)).otherwise(personal(s, runs)))
    return found.select("doc_id", "certain", F.transform(accepted, lambda s: s.dropFields("number", "votes")).alias("added"))
