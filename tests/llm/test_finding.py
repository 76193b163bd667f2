"""Secrets, benchmark leaks and pseudonyms against plain searches."""

import random
import re

import pytest
from pyspark.sql import functions as F

from rows import odd_documents, sentence
from skymart.llm import decontaminate, pseudonyms, secrets


def test_secret_spans_match_a_plain_search(spark):
    # The credentials are made up for this test.
    texts = [
        'é\U0001f389 PassWord = "abc123" then secret:token:abcdef1', "AKIA" + "A1" * 9 + " AKIASHORT", "x" + "0af3" * 8 + " api-key=1 APIKEY='zzzzzz'",
        "-----BEGIN RSA PRIVATE KEY-----", "token=short", "token=" + "ab12" * 9,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r[0]: r[1] for r in secrets.find_secrets(docs).select("doc_id", secrets.listed(F.col("spans"))).collect()}
    for doc_id, text in enumerate(texts):
        want = [(m.start(), k, f"{r.kind}:{m.start()}:{m.end()}") for k, r in enumerate(secrets.BASE_RULES + secrets.MORE_RULES) for m in re.finditer(r.pattern, text) if len(m.group(r.group)) >= r.least]
        assert found[doc_id] == ",".join(w[2] for w in sorted(want))


def test_trigram_queries_never_miss():
    assert secrets.trigram_query("[0-9a-f]{24,}") == []
    assert secrets.trigram_query("ab(cd|xy)?z[0-9]+key") == [[frozenset({"abc", "bcd", "cdz"}), frozenset({"abx", "bxy", "xyz"}), frozenset({"abz"})], [frozenset({"key"})]]


def test_closest_matches_the_table_method():
    rng = random.Random(6)
    for _ in range(300):
        a, b = ("".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(2))
        row = list(range(len(a) + 1))
        best = row[-1]
        for c in b:
            last, row[0] = row[0], 0
            for j, x in enumerate(a, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != c))
            best = min(best, row[-1])
        assert decontaminate.closest(a, b)[0] == best


def test_leaks_with_edits_are_found_and_clean_texts_left(spark):
    rng = random.Random(7)
    items = [(i, sentence(rng, 30)) for i in range(20)]
    changed = items[3][1].replace("a", "@", 3)
    rows = [(1, sentence(rng, 50) + "\n" + items[5][1].upper()), (2, sentence(rng, 90)), (3, sentence(rng, 9) + " " + changed + " end"), (4, None)]
    matchers = decontaminate.matchers(spark.createDataFrame([*items, (99, None), (98, "")], "item_id long, text string"))
    found = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", decontaminate.benchmark_matches(F.col("text"), matchers).alias("m")).collect()
    assert {r.doc_id: [(m.item_id, m.distance) for m in r.m] for r in found} == {1: [(5, 0)], 2: [], 3: [(3, 3)], 4: []}
    assert decontaminate.plain(rows[2][1])[found[2].m[0].start : found[2].m[0].end] == decontaminate.plain(changed)


def test_matches_equal_a_search_of_every_item_in_every_text():
    """Items with repeated parts, edits up to and beyond the budget, and short items."""
    rng, hits = random.Random(8), 0
    for _ in range(300):
        part = sentence(rng, rng.randint(1, 3)).lower()
        items = [" ".join([part] * rng.randint(2, 5) + [sentence(rng, rng.randint(0, 9))]), sentence(rng, 12), "abc de"]
        text = list(rng.choice(items))
        for _ in range(rng.randint(0, 6)):
            text.insert(rng.randrange(len(text)), "#") if rng.random() < 0.5 else text.pop(rng.randrange(len(text)))
        text = " ".join([sentence(rng, 4), part, "".join(text), part, sentence(rng, 4), rng.choice(["abc de.", "abc def", "xabc de"])])
        matcher = decontaminate.ItemMatcher(list(enumerate(items)))
        want = {i: e for i, t in enumerate(items[:2]) if (e := decontaminate.closest(p := decontaminate.plain(t), decontaminate.plain(text))[0]) <= matcher.budget(p)}
        if re.search(r"(?<!\w)abc de(?!\w)", decontaminate.plain(text)):
            want[2] = 0
        assert {m[0]: m[1] for m in matcher.find(text) if len(decontaminate.plain(items[m[0]])) >= 40 or m[0] == 2} == {i: e for i, e in want.items() if len(decontaminate.plain(items[i])) >= 40 or i == 2}
        hits += len(want)
    assert hits > 200 and decontaminate.ItemMatcher([]).find("abc") == []


def test_permutation_has_no_collisions(spark):
    out = spark.range(189 * 7).select(pseudonyms.permute(F.col("id"), (189, 7), "k")).collect()
    assert sorted(r[0] for r in out) == list(range(189 * 7))


def test_slash_dates_never_share_a_pseudonym(spark):
    days = spark.range(12000).select(F.date_add(F.lit("1990-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    texts = days.select(F.explode(F.array(F.date_format("d", "MM/dd/yyyy"), F.date_format("d", "dd/MM/yyyy"))).alias("t")).distinct().collect()
    docs = spark.createDataFrame([(i, " ; ".join(r.t for r in texts[i::40])) for i in range(40)], "doc_id long, text string")
    found = [d for r in pseudonyms.pseudonymise(docs, "k").collect() for d in r.text.split(" ; ")]
    assert len(found) == len(set(found)) == len(texts)


def test_numbers_in_other_groups_are_replaced(spark):
    # These numbers are made up for this test; the last one isn't valid.
    values = ["+49 30 1234567", "06 12 34 56 78", "+44 20 7946 0958", "+298 12 34 56", "3782 822463 10005", "3782 822463 10006"]
    docs = spark.createDataFrame([(1, " ; ".join(values))], "doc_id long, text string")
    found = pseudonyms.pseudonymise(docs, "k").first().text.split(" ; ")
    assert [a != b for a, b in zip(values, found)] == [True] * 5 + [False]
    assert [re.sub(r"\d", "9", a) for a in values] == [re.sub(r"\d", "9", b) for b in found]


def test_pseudonyms_keep_format_and_links(spark):
    # All personal data here is made up for this test.
    values = ["4111 1111 1111 1111", "+1 (454) 555-9913", "10.20.30.40", "ann.b7@mail.example.com", "2021-02-28", "123-45-6789"]
    invalid = ["4111 1111 1111 1112", "999.1.1.1", "2021-02-30"]
    rows = [(1, " ; ".join(values + invalid)), (2, " ; ".join(reversed(values)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, two = (r.text.split(" ; ") for r in pseudonyms.pseudonymise(docs, "k").orderBy("doc_id").collect())
    shape = lambda t: re.sub(r"[a-z]", "a", re.sub(r"\d+", "9", t))
    assert one[:6] == two[::-1] and one[6:] == invalid
    for old, new in zip(values, one):
        assert old != new and shape(old) == shape(new)
    digits = [int(c) for c in re.sub(r"\D", "", one[0])][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_odd_rows(spark):
    docs = odd_documents(spark)
    for out in (secrets.find_secrets(docs), pseudonyms.pseudonymise(docs, "k")):
        assert out.count() == 11
    assert secrets.find_secrets(docs.limit(0)).count() == pseudonyms.pseudonymise(docs.limit(0), "k").count() == 0
