"""Near copies against all pairs, repeated passages against their definition."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from rows import odd_documents, sentence
from skymart.llm import line_chunks, near_dups


def groups_of_all_pairs(rows):
    sets = {}
    for doc_id, text in rows:
        w = (text or "").lower().split()
        k = min(5, len(w))
        sets[doc_id] = {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if k else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


def test_near_duplicates_match_all_pairs(spark):
    rng, rows = random.Random(2), []
    for _ in range(40):
        words = sentence(rng, rng.randint(3, 120)).split()
        for _ in range(rng.choice([1, 1, 2, 5, 30])):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = sentence(rng, 1)
            rows.append((len(rows), " ".join(copy)))
    found = near_dups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == groups_of_all_pairs(rows)


def test_near_duplicates_of_odd_rows(spark):
    found = near_dups.near_duplicates(odd_documents(spark)).collect()
    assert len(found) == 11
    assert all(r.component_id == r.doc_id and r.kept for r in found if r.doc_id is not None)
    assert sorted((r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is None and r.n_shingles) == [(36, 4, False)]


def test_near_duplicates_of_no_rows(spark):
    assert near_dups.near_duplicates(odd_documents(spark).limit(0)).count() == 0


def test_one_near_copy_stays_with_repeated_and_missing_ids(spark):
    rng = random.Random(8)
    a, b, c = (sentence(rng, 40) for _ in range(3))
    rows = [(None, a), (7, a), (7, a), (3, a), (None, b), (None, b), (5, c), (5, c), (8, ""), (9, "")]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter(map(tuple, left)) == Counter([(3, a), (None, b), (5, c), (8, ""), (9, "")])


def test_repeated_passages_stay_once(spark):
    rng = random.Random(4)
    passage = "\n".join(sentence(rng, 25) for _ in range(3))
    short = "Seen before."
    rows = [(i, "\n".join([sentence(rng), short, sentence(rng), passage, sentence(rng)])) for i in range(20)]
    found = line_chunks.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = {r.doc_id: r.text for r in found}
    assert texts[0] == rows[0][1]
    for doc_id, text in rows[1:]:
        assert texts[doc_id] == text.replace("\n" + passage, "")
    assert Counter(r.removed_lines for r in found) == {0: 1, 3: 19}


@pytest.mark.parametrize("kind", ["short", "blank-separated", "mixed", "one line in a row"])
def test_passages_go_whole_whatever_their_lines(spark, kind):
    rng = random.Random(6)
    short, long = [sentence(rng, 6) for _ in range(9)], [sentence(rng, 25) for _ in range(3)]
    lines = {"short": short, "blank-separated": "\n\n".join(short).split("\n"), "mixed": [long[0], short[0], long[1], short[1], short[2], long[2], short[3]], "one line in a row": short[:1] * 4}[kind]
    often = [sentence(rng, 5) for _ in range(4)]
    rows = [(i, "\n".join([sentence(rng), often[i % 4], *lines, often[i * 7 % 3], sentence(rng)])) for i in range(12)]
    found = line_chunks.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = {r.doc_id: r.text.split("\n") for r in found}
    assert left[0] == [x for i, x in enumerate(rows[0][1].split("\n")) if kind != "one line in a row" or i not in (4, 5)]
    for r in found:
        if r.doc_id:
            assert not set(left[r.doc_id]) & set(lines)
            assert {left[r.doc_id][0], left[r.doc_id][-1]} == {rows[r.doc_id][1].split("\n")[0], rows[r.doc_id][1].split("\n")[-1]}
            assert r.removed_lines == len(rows[r.doc_id][1].split("\n")) - len(left[r.doc_id])


def test_rows_that_repeat_an_id_and_text_bring_their_pairs_once(spark):
    rng = random.Random(7)
    text = "\n".join(sentence(rng) for _ in range(5))
    docs = spark.createDataFrame([(1, text)] * 50 + [(2, text)], "doc_id long, text string")
    pairs = line_chunks.repeated_pairs(line_chunks._keyed(docs)).collect()
    assert len(pairs) == 2 and pairs[0].pairs and len({len(r.pairs) for r in pairs}) == 1
    assert all(len(r.pairs) <= 2 * 5 for r in pairs)
    left = Counter((r.doc_id, r.text) for r in line_chunks.drop_repeated_chunks(docs).collect())
    assert left == {(1, text): 50, (2, ""): 1}


def test_line_chunks_keep_odd_rows_and_columns(spark):
    docs = odd_documents(spark)
    out = line_chunks.drop_repeated_chunks(docs)
    assert out.columns == [*docs.columns, "removed_lines"] and out.count() == 11
    assert line_chunks.drop_repeated_chunks(docs.limit(0)).count() == 0
    kept = {r.doc_id: r.text for r in out.collect() if r.doc_id is not None}
    assert {k: v for k, v in kept.items() if k != 4} == {r.doc_id: r.text for r in docs.collect() if r.doc_id not in (None, 4)}
