"""URL filter by empirical-Bayes host reputation.

Labelled page outcomes (bad or not) are counted by host, registered domain and suffix. Each level's
rate of bad pages is shrunk towards the level above it by a beta-binomial prior, whose strength is
estimated from how much the rates differ between the names of that level. A host is blocked when
the lower bound of its posterior rate is above a threshold. Fixed rules come first.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgeline.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS = ["suffix", "domain", "host"]  # a domain is the public suffix of a host and one label more
SUFFIX_FILE = Path(__file__).with_name("public_suffixes.txt")


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for ``host``, its subdomains and every path that starts with ``path``."""
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + F.lit(3))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    ordered = sorted(rules, key=lambda r: -len(r.text))
    fits = [F.when(((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
                   F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


@functools.cache
def _suffix_rules() -> dict[tuple[str, int], str]:
    """SQL lists of the public suffixes with several labels, by kind (plain, ``*`` or ``!``) and number of labels."""
    names = defaultdict(list)
    for line in SUFFIX_FILE.read_text(encoding="utf-8").splitlines():
        if line and not line.startswith("//"):
            kind = line[0] if line[0] in "*!" else ""
            names[kind, line.count(".") + 1].append("'" + line.removeprefix("*.").removeprefix("!") + "'")
    return {key: ", ".join(part) for key, part in names.items()}


def _with_levels(df: DataFrame) -> DataFrame:
    """Add the public suffix of ``host``, the longest that fits and else its last label, and its domain."""
    rules = _suffix_rules()
    last = lambda labels: f"substring_index(host, '.', -{labels})"
    sizes = []
    for n in range(max(n for _, n in rules), 1, -1):
        if ("!", n) in rules:
            sizes.append(f"WHEN {last(n)} IN ({rules['!', n]}) THEN {n - 1}")
        if ("", n) in rules:
            sizes.append(f"WHEN {last(n)} IN ({rules['', n]}) THEN {n}")
        if ("*", n) in rules:
            sizes.append(f"WHEN {last(n - 1)} IN ({rules['*', n]}) AND {last(n)} <> {last(n - 1)} THEN {n}")
    labels = F.expr(f"CASE {' '.join(sizes)} ELSE 1 END")
    return (df.withColumn("labels", labels)
            .withColumns({"domain": F.expr("substring_index(host, '.', -labels - 1)"), "suffix": F.expr("substring_index(host, '.', -labels)")})
            .drop("labels"))


def _prior_strength(level: DataFrame) -> float:
    """Pages that the prior of a level counts for, by the method of moments: the less the observed
    rates spread around their parents' rates, the stronger the prior. Between 1 and 1000."""
    expected = F.col("prior") * (1 - F.col("prior"))
    row = level.where("n > 1").agg(
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("prior"), 2)).alias("spread"),
        F.sum(expected).alias("chance"), F.sum(F.col("n") * expected).alias("most")).first()
    between = ((row["spread"] or 0.0) - (row["chance"] or 0.0)) / max((row["most"] or 0.0) - (row["chance"] or 0.0), 1e-9)
    return min(1000.0, max(1.0, 1 / max(between, 1e-3) - 1))


def host_reputation(outcomes: DataFrame, bound: float = 1.645) -> DataFrame:
    """Posterior rate of bad pages of every name, from ``outcomes`` (``host``, ``bad`` 0/1).

    Returns ``level`` (suffix, domain or host), ``name``, ``n``, ``rate`` and ``low``, the rate's
    lower bound (``bound`` standard deviations below it). Rows with a null are left out. With no
    outcomes the result is empty.
    """
    counts = stored(_with_levels(outcomes.dropna(subset=["host", "bad"])).groupBy("suffix", "domain", "host")
                    .agg(F.count("*").alias("n"), F.sum("bad").alias("bad")), "host-counts")
    total = counts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = ((total["bad"] or 0) + 1) / ((total["n"] or 0) + 2)
    result, above = None, None
    for depth, level in enumerate(LEVELS):
        names = counts.groupBy(*LEVELS[: depth + 1]).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        if above is None:
            names = names.withColumn("prior", F.lit(overall))
        else:
            names = names.join(above.select(*LEVELS[:depth], F.col("rate").alias("prior")), LEVELS[:depth])
        names = stored(names, "host-level")
        strength = _prior_strength(names)
        rate = (F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength)
        above = names.withColumn("rate", rate)
        part = above.select(F.lit(level).alias("level"), F.col(level).alias("name"), "n", "rate",
                            (F.col("rate") - bound * F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("n") + strength + 1))).alias("low"))
        result = part if result is None else result.unionByName(part)
    return stored(result, "host-reputation")


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], threshold: float = 0.25,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every URL.

    Returns one row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (the longest
    rule that fits, else null), ``verdict`` and ``bad_rate_low``. Without a rule, a page is blocked
    when the lower bound of the bad rate of its host is above ``threshold``; for a host without
    labelled pages its domain counts, then its suffix, and without any it is allowed. A null URL,
    or one without ``://``, has an empty host and path. Repeated rows are judged each; other
    columns are ignored.
    """
    host, path = url_parts(F.col(url_col))
    judged = _with_levels(pages.select(F.col(id_col).alias("page_id"), F.coalesce(host, F.lit("")).alias("host"),
                                       F.coalesce(path, F.lit("")).alias("path")))
    reputation = host_reputation(outcomes)
    for level in LEVELS:
        known = reputation.where(F.col("level") == level).select(F.col("name").alias(level), F.col("low").alias(f"{level}_low"))
        judged = judged.join(known, level, "left")
    low = F.coalesce("host_low", "domain_low", "suffix_low")
    fit = matching_rule(F.col("host"), F.col("path"), rules)
    return (judged.withColumn("fit", fit)
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce(F.col("fit.verdict"), F.when(low > threshold, "block").otherwise("allow")).alias("verdict"),
                    low.alias("bad_rate_low")))
