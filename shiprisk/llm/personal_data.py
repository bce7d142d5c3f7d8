"""Personal data in texts, with SQL functions only.

E-mail and IP addresses, card and phone numbers follow fixed rules. Other identifiers (keys,
account numbers) have no rule that is always right; for them labelers vote, expectation
maximisation finds out from their agreement how far each can be trusted, and a classifier
learns from the resulting probabilities what such an identifier looks like.
"""

from __future__ import annotations

import math
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm.common import free_name
from shiprisk.sources.tables import read_table

# Possessive quantifiers keep the patterns linear on very long runs of their characters.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
IP_RANGE = rf"^{_PART}(?:\.{_PART}){{3}}$"
IDENTIFIER = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{9,}+"

# Beginnings of widely used access keys, and words that announce an identifier.
KEY_STARTS = r"^(?:AKIA|ASIA|AIza|ghp_|gho_|sk-|xoxb-|xoxp-|eyJ)"
ANNOUNCING = r"(?i)\b(?:account|card|iban|id|key|licen[cs]e|passport|password|patient|secret|ssn|tax|token)\W*$"
ACCEPT = 0.9
SPAN = "array<struct<start: int, end: int, value: string, before: string>>"


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches with code-point positions: what ``split`` leaves between them says
    how far apart they are."""
    both = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    none = F.array().cast(SPAN)
    walk = F.aggregate(
        F.filter(both, lambda x: x["hit"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda a, x: F.struct(
            (a["at"] + F.length(x["gap"]) + F.length(x["hit"])).alias("at"),
            F.array_append(a["found"], F.struct(
                (a["at"] + F.length(x["gap"])).alias("start"),
                (a["at"] + F.length(x["gap"]) + F.length(x["hit"])).alias("end"),
                x["hit"].alias("value"), F.right(x["gap"], F.lit(24)).alias("before"))).alias("found")),
        lambda a: a["found"])
    return F.when(text.rlike(pattern), walk).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the card checksum."""
    digits = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(digits, F.lit(0), lambda s, d: s + F.coalesce(d, F.lit(0))) % 10 == 0


def rule_spans(text: Column) -> dict[str, Column]:
    """Spans of the four kinds that rules decide; a match that fails its check is dropped."""
    size = lambda x: F.length(_digits(x["value"]))
    return {
        "email": matches(text, EMAIL),
        "ip": F.filter(matches(text, IP), lambda x: x["value"].rlike(IP_RANGE)),
        "card": F.filter(matches(text, CARD), lambda x: size(x).between(16, 19) & luhn(_digits(x["value"]))),
        "phone": F.filter(matches(text, PHONE), lambda x: size(x).between(8, 15)),
    }


def votes(x: Column) -> list[Column]:
    """What each labeler says of an identifier-like word: its format, a list of announcing
    words, running prose before it, and a mix of characters that words do not have."""
    value, before = x["value"], x["before"]
    return [value.rlike(KEY_STARTS) | value.rlike("^[0-9]{9,19}$"),
            before.rlike(ANNOUNCING),
            before.rlike(r"\p{Ll}[.,:;]?\s$"),
            value.rlike("[0-9].*[0-9].*[0-9]") & ~value.rlike("[a-z]{4}") & ~value.rlike(r"(.)\1{3}")]


def traits(x: Column) -> list[Column]:
    """What the final classifier sees of a span."""
    value = x["value"]
    return [F.least(F.floor(F.length(value) / 4), F.lit(8)),
            F.floor(4 * F.length(_digits(value)) / F.length(value)),
            value.rlike("[A-Z]"), value.rlike("[a-z]"), value.rlike("[_-]")]


def vote_posteriors(counts: dict[tuple[bool, ...], int], rounds: int = 50) -> dict[tuple[bool, ...], float]:
    """Probability that a span is personal for each combination of votes, by expectation
    maximisation over the labelers' hit and false-alarm rates. Labelers start out better than
    chance, which settles what the two classes mean."""
    n = len(next(iter(counts), ()))
    share, hit, alarm = 0.5, [0.8] * n, [0.2] * n
    total, found = sum(counts.values()), {}
    for _ in range(rounds if total else 0):
        for v in counts:
            yes = share * math.prod(h if x else 1 - h for x, h in zip(v, hit, strict=True))
            no = (1 - share) * math.prod(a if x else 1 - a for x, a in zip(v, alarm, strict=True))
            found[v] = yes / (yes + no)
        mass = sum(c * found[v] for v, c in counts.items())
        share = (mass + 1) / (total + 2)
        hit = [(sum(c * found[v] for v, c in counts.items() if v[i]) + 1) / (mass + 2) for i in range(n)]
        alarm = [(sum(c * (1 - found[v]) for v, c in counts.items() if v[i]) + 1) / (total - mass + 2) for i in range(n)]
    return found


def fit_span_classifier(rows: list[tuple[tuple[bool, ...], tuple, int]]) -> list[str]:
    """Trait combinations that the classifier accepts: naive Bayes on the traits, trained with
    the votes' probabilities as weights."""
    votes_seen: dict[tuple[bool, ...], int] = {}
    for v, _, c in rows:
        votes_seen[v] = votes_seen.get(v, 0) + c
    chance = vote_posteriors(votes_seen)
    yes, no, own = {}, {}, [1.0, 1.0]
    for v, t, c in rows:
        own[0] += c * chance[v]
        own[1] += c * (1 - chance[v])
        for trait in enumerate(t):
            yes[trait] = yes.get(trait, 0.5) + c * chance[v]
            no[trait] = no.get(trait, 0.5) + c * (1 - chance[v])
    accepted = []
    for t, _ in groupby(sorted({t for _, t, _ in rows}, key=str)):
        odds = math.log(own[0] / own[1]) + sum(
            math.log(yes[x] / (own[0] + 1)) - math.log(no[x] / (own[1] + 1)) for x in enumerate(t))
        if odds >= math.log(ACCEPT / (1 - ACCEPT)):
            accepted.append("|".join(map(str, t)))
    return accepted


def _code(parts: list[Column]) -> Column:
    return F.concat_ws("|", *(F.coalesce(p.cast("int").cast("string"), F.lit("0")) for p in parts))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add to every document ``personal_data``: spans with ``kind``, ``start`` and ``end`` (in
    code points, end exclusive), ordered by kind (email, ip, card, phone, identifier) and place.

    Spans of the first four kinds are the rules' own; an identifier is added only where it
    overlaps none of them. A null or empty text has no spans; the column replaces one of the same
    name; an empty table gives no rows. The votes are counted over all documents, and only their
    combinations, a few hundred at most, are gathered to train the classifier.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    seen = (docs.select(F.explode(matches(body, IDENTIFIER)).alias("x"))
            .groupBy(_code(votes(F.col("x"))).alias("votes"), _code(traits(F.col("x"))).alias("traits")).count().collect())
    accepted = fit_span_classifier([(tuple(v == "1" for v in r["votes"].split("|")), tuple(r["traits"].split("|")), r["count"])
                                    for r in seen])

    def labelled(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))

    rules = free_name("rules", docs)
    found = docs.drop("personal_data").withColumn(
        rules, F.concat(*(labelled(kind, spans) for kind, spans in rule_spans(body).items())))
    others = F.filter(matches(body, IDENTIFIER), lambda x: _code(traits(x)).isin(accepted) & ~F.exists(
        rules, lambda r: (r["start"] < x["end"]) & (x["start"] < r["end"]))) if accepted else F.array().cast(SPAN)
    return found.withColumn("personal_data", F.concat(rules, labelled("identifier", others))).drop(rules)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    kinds = ("email", "ip", "card", "phone")
    spell = lambda spans: F.array_join(F.transform(
        spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    spans = F.col("personal_data")
    of_kind = lambda k: F.filter(spans, lambda x: x["kind"] == k)
    return found.select(
        "doc_id", *(F.size(of_kind(k)).cast("long").alias("n_" + k) for k in kinds),
        F.sha2(spell(F.filter(spans, lambda x: x["kind"] != "identifier")), 256).alias("base_sha256"),
        spell(spans).alias("spans"))
