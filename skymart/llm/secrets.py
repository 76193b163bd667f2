"""Secrets in texts, found over a trigram inverted index.

Each rule's pattern is turned into a Boolean query over the trigrams that any
match must contain.  The index holds a posting for each document and trigram
that some rule asks for; intersecting postings gives a rule's candidates, and
only these are searched with the pattern.  A rule without a mandatory trigram
searches every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.spans import matches

#: Alternatives of a literal followed up; beyond, the part counts as unknown.
MOST_STRINGS = 64
SPANS = "array<struct<start: long, rank: int, kind: string, end: long>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of the pattern's ``group``."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


def _strings(node) -> set[str] | None:
    """All lower-cased strings that a parsed part matches, or None if unknown or too many."""
    name, value = str(node[0]), node[1]
    if name == "LITERAL":
        return {chr(value).lower()}
    if name == "SUBPATTERN":
        return _joined(value[3])
    if name == "BRANCH":
        parts = [_joined(p) for p in value[1]]
        return None if None in parts else set().union(*parts)
    if name == "MAX_REPEAT" and value[1] == 1:
        inner = _joined(value[2])
        return inner if inner is None or value[0] == 1 else inner | {""}
    if name == "IN" and len(value) <= 8 and all(str(x[0]) == "LITERAL" for x in value):
        return {chr(x[1]).lower() for x in value}
    return None


def _joined(parts) -> set[str] | None:
    out = {""}
    for node in parts:
        found = _strings(node)
        if found is None or len(out) * len(found) > MOST_STRINGS:
            return None
        out = {a + b for a in out for b in found}
    return out


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Clauses that all hold for a text with a match; a clause holds if the text has all trigrams of one of its sets."""
    clauses: list[list[frozenset[str]]] = []

    def close(strings: set[str]) -> None:
        sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
        if frozenset() not in sets:
            clauses.append(sorted(sets, key=sorted))

    run = {""}
    for node in re._parser.parse(pattern):
        found = _strings(node)
        if found is None or len(run) * len(found) > MOST_STRINGS:
            close(run)
            run = found if found is not None else {""}
        else:
            run = {a + b for a in run for b in found}
    close(run)
    return clauses


def postings(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc_id, trigram) for each trigram that a rule asks for and a whole text contains, case apart."""
    wanted = sorted({g for r in rules for clause in trigram_query(r.pattern) for s in clause for g in s})
    has = F.filter(F.array(*map(F.lit, wanted)), lambda g: F.contains(F.col("low"), g))
    return docs.select("doc_id", F.lower("text").alias("low")).select("doc_id", F.explode(has).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query each document's postings fulfil."""

    def holds(rule: Rule) -> Column:
        out = F.lit(True)
        for clause in trigram_query(rule.pattern):
            either = F.lit(False)
            for s in clause:
                either = either | (F.size(F.array_intersect("has", F.array(*map(F.lit, sorted(s))))) == len(s))
            out = out & either
        return F.when(out, F.lit(rule.kind))

    asked = [r for r in rules if trigram_query(r.pattern)]
    per_doc = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("has"))
    kinds = F.array_compact(F.array(*[holds(r) for r in asked]))
    return per_doc.select("doc_id", kinds.alias("kinds")).filter(F.size("kinds") > 0)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: an array of (start, rank, kind, end) in order of start, then of the rules.

    Null and empty texts have no spans.  Rows without an id are searched with
    every rule; rows that repeat an id are searched one by one.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = candidates(postings(docs.filter("doc_id is not null"), rules), rules)
    rows = docs.join(found, "doc_id", "left")

    def spans(rank: int, rule: Rule) -> Column:
        every = F.filter(matches(F.col("text"), rule.pattern, rule.group), lambda m: F.length(m["value"]) >= rule.least)
        out = F.transform(every, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), m["end"].alias("end")))
        if not trigram_query(rule.pattern):
            return out
        search = F.col("doc_id").isNull() | F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))
        return F.when(search, out).otherwise(F.array().cast(SPANS))

    return rows.select("doc_id", F.array_sort(F.concat(*[spans(i, r) for i, r in enumerate(rules)])).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
