"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon holds word beginnings that occur almost only in documents labelled
toxic, and the whole words of that kind, which are also found with one edit.  Its
trie is intersected with a Levenshtein automaton; the product automaton is built
step by step as texts need it, so a word costs a few look-ups.  Ordinary words
that happen to be one edit from a toxic one are no hits.  Each hit is weighed by the words around it: between quotation marks
or next to a word of reporting it counts little.  A small logistic model turns
the hits of a whole text into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.common import stored

SAMPLE_DOCS = 20_000
MOST_TERMS = 5000
#: Lengths of word beginnings that may become terms; edits are allowed from FUZZY_FROM letters on.
TERM_CHARS = range(4, 13)
FUZZY_FROM = 5
#: Clean documents with a term, as a share of the toxic ones, up to which it counts as telling.
CLEAN_SHARE = 0.03
#: Follows a whole word where it is counted beside word beginnings.
END = "."
WINDOW = 4
QUOTED_WEIGHT = 0.15
QUOTES = "\"“”„«»‘’`"
REPORTING = frozenset("said says wrote called quote quoted quotes word words term dice dijo palabra dit mot sagte wort".split())
_TRIM = ".,;:!?()[]{}<>*_-'" + QUOTES
_LETTERS = re.compile(r"[^\W\d_]+")
CACHED_WORDS = 1_000_000


@dataclass
class TermAutomaton:
    """Trie of terms intersected with a Levenshtein automaton of one edit, made deterministic as words are read.

    ``terms`` are word beginnings; ``words``, by default the same, are whole words that may have an edit.
    """

    terms: list[str]
    words: list[str] | None = None
    steps: dict = field(default_factory=dict)

    def __post_init__(self):
        self.children: list[dict[str, int]] = [{}]
        self.ends = {self._add(term) for term in self.terms}
        self.wholes = {self._add(word): word for word in (self.terms if self.words is None else self.words)}

    def _add(self, term: str) -> int:
        node = 0
        for c in term:
            if c not in self.children[node]:
                self.children[node][c] = len(self.children)
                self.children.append({})
            node = self.children[node][c]
        return node

    def _step(self, state: frozenset, c: str) -> frozenset:
        out = set()
        for node, edits in state:
            below = self.children[node]
            if c in below:
                out.add((below[c], edits))
            if not edits:
                out.add((node, 1))
                for child in below.values():
                    out.add((child, 1))
                    if c in self.children[child]:
                        out.add((self.children[child][c], 1))
        return frozenset(out)

    def _read(self, word: str) -> frozenset | None:
        """The state after ``word``, or None once it begins with a term."""
        state = frozenset([(0, 0)])
        for c in word:
            key = state, c
            if key not in self.steps:
                new = self._step(state, c)
                self.steps[key] = new, any(e == 0 and n in self.ends for n, e in new)
            state, exact = self.steps[key]
            if exact:
                return None
            if not state:
                break
        return state

    def _close(self, state: frozenset) -> set[str]:
        nodes = {n for n, _ in state} | {child for n, e in state if not e for child in self.children[n].values()}
        return {self.wholes[n] for n in nodes if n in self.wholes and len(self.wholes[n]) >= FUZZY_FROM}

    def close(self, word: str) -> set[str]:
        """The whole words one edit from ``word``, if it is no hit without an edit."""
        return self._close(self._read(word)) if self.match(word) == 1 else set()

    def match(self, word: str) -> int:
        """2 if the word begins with a term or is a whole word, 1 if it is one edit from a whole word, else 0."""
        state = self._read(word)
        if state is None or any(e == 0 and n in self.wholes for n, e in state):
            return 2
        return int(bool(self._close(state)))


@dataclass
class ToxicityModel:
    """Terms, whole words that may have an edit, ordinary words close to them, and the weights of a text's features."""

    terms: list[str]
    words: list[str] = field(default_factory=list)
    ordinary: frozenset[str] = frozenset()
    weights: np.ndarray = field(default_factory=lambda: np.zeros(5))

    def __getstate__(self):
        return {"terms": self.terms, "words": self.words, "ordinary": self.ordinary, "weights": self.weights}

    def _match(self, word: str) -> int:
        kind = self.automaton.match(word)
        return 0 if kind == 1 and word in self.ordinary else kind

    def features(self, text: str | None, misspelled: bool = False) -> list[float]:
        """Of a whole text: 1, strength of exact and of misspelled hits, of quoted hits, and any exact hit.

        With ``misspelled``, as if every hit had an edit.
        """
        if not hasattr(self, "automaton"):
            self.automaton, self.known = TermAutomaton(self.terms, self.words), {}
        words, known = (text or "").lower().split(), self.known
        new = {w: self._match(w.strip(_TRIM)) for w in set(words) if w not in known}
        if len(known) < CACHED_WORDS:
            known.update(new)
        sums = [0.0, 0.0, 0.0]
        if any(new.values()) or any(map(known.get, words)):
            for i, w in enumerate(words):
                kind = known[w] if w in known else new[w]
                if kind:
                    quoted = self.quoted(words, i)
                    sums[1 if misspelled else 2 - kind] += QUOTED_WEIGHT if quoted else 1.0
                    sums[2] += quoted
        return [1.0, *np.log1p(sums).tolist(), float(sums[0] >= 1)]

    @staticmethod
    def quoted(words: list[str], i: int) -> bool:
        """Whether the words around a hit quote it: quotation marks on both sides, or a word of reporting."""
        before, after = words[max(0, i - WINDOW) : i + 1], words[i : i + WINDOW + 1]
        marks = any(w[0] in QUOTES for w in before) and any(w.rstrip(".,;:!?")[-1:] in QUOTES for w in after if w.rstrip(".,;:!?"))
        return marks or any(w.strip(_TRIM) in REPORTING for w in before[:-1] + after[1:])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.dot(self.weights, self.features(text)))))


def letter_words(text: str | None) -> set[str]:
    """The distinct runs of letters of a text, lower-cased."""
    return set(_LETTERS.findall((text or "").lower()))


def one_of_each_kin(rows: DataFrame) -> DataFrame:
    """``rows`` (doc_id, text, label) with one document of each label and least word hash, which near copies share."""

    def kin(batches):
        for batch in batches:
            words = [np.array(sorted(letter_words(t)) or [""], object) for t in batch["text"]]
            least = [int(pd.util.hash_array(w, categorize=False).min() >> np.uint64(1)) for w in words]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "kin": least})

    ids = rows.mapInPandas(kin, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, label int, kin long")
    return rows.join(F.broadcast(ids.groupBy("label", "kin").agg(F.min("doc_id").alias("doc_id")).select("doc_id")), "doc_id", "left_semi")


def learn_terms(rows: DataFrame) -> tuple[list[str], list[str], frozenset[str]]:
    """Word beginnings and whole words of ``rows`` (doc_id, text, label) that occur almost only with label 1, more often than chance explains.

    The third part are ordinary words one edit from a whole word.  Each task
    counts the documents of a term batch by batch; near copies count once.
    """

    def count(batches):
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"], batch["label"]):
                words = letter_words(text)
                seen[label].update({w[:n] for w in words for n in TERM_CHARS if n <= len(w)})
                seen[label].update(w + END for w in words if len(w) >= FUZZY_FROM - 1)
            for label, terms in seen.items():
                yield pd.DataFrame({"term": list(terms), "bad": [label * n for n in terms.values()], "n": list(terms.values())})

    n, bad = rows.agg(F.count("*"), F.sum("label")).first()
    if not bad or bad == n:
        return [], [], frozenset()
    least = max(3, log(1e6) / log(n / bad))
    counts = one_of_each_kin(rows).mapInPandas(count, "term string, bad long, n long")
    counts = counts.groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    whole, clean = F.col("term").endswith(END), F.col("n") - F.col("bad")
    counts = stored(counts.filter(whole | (F.col("bad") >= least)), "terms")
    telling = (F.col("bad") >= least) & (clean <= CLEAN_SHARE * F.col("bad"))
    most = lambda kind: counts.filter(telling & kind).orderBy(F.desc("bad"), "term").limit(MOST_TERMS).collect()
    terms: set[str] = set()
    for term in sorted((r.term for r in most(~whole)), key=lambda t: (len(t), t)):
        if not any(term[:k] in terms for k in TERM_CHARS):
            terms.add(term)
    words = {r.term.removesuffix(END): r.bad for r in most(whole)}
    return sorted(terms), *without_ordinary(counts.filter(whole & ~telling & (clean > 0)).select("term", clean.alias("clean")), sorted(terms), words)


def without_ordinary(others: DataFrame, terms: list[str], words: dict[str, int]) -> tuple[list[str], frozenset[str]]:
    """``words`` (with their toxic documents) that are telling with an edit too, and the ordinary words close to them.

    ``others`` (term, clean) has the words of clean documents.  Those of several
    documents are ordinary.  Those of one show how many unknown words come close
    by chance; a word with too many of them is not searched with edits.
    """

    def near(batches):
        automaton = TermAutomaton(terms, list(words))
        for batch in batches:
            found = [(t, n, w) for t, n in zip(batch["term"].str.removesuffix(END), batch["clean"]) for w in automaton.close(t)]
            yield pd.DataFrame(found, columns=["term", "clean", "word"])

    close = others.mapInPandas(near, "term string, clean long, word string").collect()
    chance = Counter(r.word for r in close if r.clean == 1)
    kept = {w for w, bad in words.items() if chance[w] <= CLEAN_SHARE * bad}
    return sorted(kept), frozenset(r.term for r in close if r.clean > 1 and r.word in kept)


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Learn terms and weights from up to ``sample_docs`` labelled documents (``labels``: doc_id, toxic).

    Labels that are null or belong to no document are passed over; without any
    of both kinds every score is 0.5.  Texts with hits are learned a second time
    as if misspelled, since few labelled documents hold misspelled terms.
    """
    chosen = labels.filter("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
    model = ToxicityModel(*learn_terms(rows))

    def features(batches):
        for batch in batches:
            x = [(label, model.features(t), t) for label, t in zip(batch["label"], batch["text"])]
            x = [(label, f) for label, f, _ in x] + [(label, model.features(t, misspelled=True)) for label, f, t in x if f[1]]
            yield pd.DataFrame(x, columns=["label", "x"])

    data = rows.mapInPandas(features, "label int, x array<double>").toPandas()
    if data["label"].nunique() == 2:
        x, y = np.array(data["x"].tolist()), data["label"].to_numpy()
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ model.weights))
            bend = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(x.shape[1])
            model.weights = model.weights + np.linalg.solve(bend, x.T @ (y - p) - 0.05 * model.weights)
    return model


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each whole text; null and empty texts are scored as texts without hits."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return score(text)
