"""Toxicity by a weighted finite-state grammar over clauses.

An insult alone says little: "he said you are no idiot" reports and negates it. Five small transducers read a
clause word by word: for insults, threats, negation, reported speech and the person aimed at. Their composition
weighs each insult or threat by what stands around it, and a document is scored by its matched clauses. Insults,
and words that take the edge off them, are learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import send_package
from .labelled import labelled_sample
from .transducers import Transducer

#: Documents with label 0 and with label 1 that insults and weights are learned from, at most.
SAMPLE_PER_CLASS = 2500
#: Lengths of beginnings of words that count as terms.
STEMS = (4, 5, 6, 7, 8)
#: A term is an insult if its odds in toxic documents are this much higher, with this likelihood ratio (as a logarithm).
MIN_ODDS, MIN_EVIDENCE = 8.0, 10.0
#: A clean document with a term outweighs so many toxic ones that it explains.
CLEAN_COST = 5

# Words of each class in English, German, French and Spanish.
THREATS = {"kill", "hurt", "destroy", "punish", "töten", "umbringen", "tuer", "frapper", "matar", "golpear"}
TARGETS = {"you", "your", "he", "she", "they", "them", "du", "dich", "ihr", "sie", "tu", "toi", "vous", "ils", "tú", "usted", "ellos"}
NEGATIONS = {"not", "no", "never", "nicht", "kein", "keine", "nie", "pas", "jamais", "no", "nunca"}
REPORTS = {"said", "says", "wrote", "called", "sagte", "schrieb", "nannte", "dit", "écrit", "appelé", "dijo", "escribió", "llamó"}

WORD = re.compile(r"[^\W_]+")
CLAUSE = re.compile(r"[.,;:!?\n]")
#: Words that a negation reaches forward.
REACH = 3
#: Factors on a match that is negated, reported, or aimed at a person of the clause.
NEGATED, REPORTED, AIMED = 0.4, 0.6, 1.5


OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, HIT = "other", "insult", "threat", "target", "negation", "report", "hit"
ALPHABET = (OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT)


def insults_hit() -> Transducer:
    """An insult is a hit wherever it stands."""
    return Transducer((0,), frozenset({0}), {(0, INSULT): (0, HIT, 1.0)})


def targets_aim() -> Transducer:
    """Hits weigh more, and threats are hits, in a clause that names a person before or after them.

    A path begins in ``plain``, or in ``awaited`` for a clause that will name someone, and then counts only if it does.
    """
    arcs = {("awaited", TARGET): ("aimed", TARGET, 1.0)}
    for state in ("awaited", "aimed"):
        arcs |= {(state, HIT): (state, HIT, AIMED), (state, THREAT): (state, THREAT, AIMED)}
    arcs["plain", THREAT] = "plain", OTHER, 1.0
    return Transducer(("plain", "awaited"), frozenset({"plain", "aimed"}), arcs)


def threats_hit() -> Transducer:
    """Threats that are still there after ``targets_aim`` are hits."""
    return Transducer((0,), frozenset({0}), {(0, THREAT): (0, HIT, 1.0)})


def negations_weaken() -> Transducer:
    """A negation weakens hits among the next words; the state is the number of words that it still reaches."""
    arcs = {(left, NEGATION): (REACH, NEGATION, 1.0) for left in range(REACH + 1)}
    for left in range(1, REACH + 1):
        arcs |= {(left, s): (left - 1, s, 1.0) for s in (OTHER, TARGET, REPORT)} | {(left, HIT): (left - 1, HIT, NEGATED)}
    return Transducer((0,), frozenset(range(REACH + 1)), arcs)


def reports_weaken() -> Transducer:
    """A word of reporting weakens all hits after it."""
    return Transducer(("own", ), frozenset({"own", "reported"}),
                      {("own", REPORT): ("reported", REPORT, 1.0), ("reported", HIT): ("reported", HIT, REPORTED)})


def clause_grammar() -> Transducer:
    """All five in one."""
    whole = insults_hit()
    for part in (targets_aim(), threats_hit(), negations_weaken(), reports_weaken()):
        whole = whole.then(part, ALPHABET)
    return whole


class Grammar:
    """The composed transducers, the words of each class, and the final step from matches to a score.

    ``insults`` maps words, and beginnings of words marked with ``*``, to weights. ``softeners`` are further words
    that weaken an insult after them.
    """

    def __init__(self, insults: dict[str, float], softeners: frozenset[str] = frozenset()):
        self.insults, self.clauses = insults, clause_grammar()
        classes = ((REPORT, REPORTS | softeners), (NEGATION, NEGATIONS), (TARGET, TARGETS), (THREAT, THREATS))
        self.classes = {word: (kind, 1.0) for kind, words in classes for word in words}
        terms = sorted({*insults, *THREATS}, key=len, reverse=True)
        whole = [re.escape(t) for t in terms if not t.endswith("*")]
        stems = [re.escape(t[:-1]) for t in terms if t.endswith("*")]
        self.find = re.compile("|".join([rf"\b(?:{'|'.join(whole)})\b"] + [rf"\b(?:{'|'.join(stems)})"] * bool(stems)))
        self.slopes = np.array([-3.0, 6.0, 1.0])

    def weight(self, word: str) -> float:
        return max(self.insults.get(t, 0.0) for t in (word, *(word[:n] + "*" for n in STEMS)))

    def symbol(self, word: str) -> tuple[str, float]:
        """The class of a word and its weight."""
        weight = self.weight(word)
        return (INSULT, weight) if weight else self.classes.get(word, (OTHER, 0.0))

    def clause(self, words: list[str]) -> float:
        """Weight of the heaviest path of one clause."""
        return self.clauses.heaviest([self.symbol(word) for word in words], HIT)

    def matched_clauses(self, text: str) -> Iterator[list[str]]:
        """The words of each clause with an insult or a threat; ``text`` is in lower case."""
        done = 0
        for match in self.find.finditer(text):
            if match.start() < done:
                continue  # in the clause before
            before = done
            for mark in CLAUSE.finditer(text, done, match.start()):
                before = mark.end()
            after = CLAUSE.search(text, match.end())
            done = after.start() if after else len(text)
            yield WORD.findall(text, before, done)

    def matches(self, text: str | None) -> tuple[float, float]:
        """The heaviest matched clause, and the logarithm of the sum of all."""
        weights = [self.clause(words) for words in self.matched_clauses((text or "").lower())]
        return max(weights, default=0.0), float(np.log1p(sum(weights)))

    def score(self, texts) -> np.ndarray:
        x = np.array([(1.0, *self.matches(t)) for t in texts]).reshape(-1, 3)
        return 1 / (1 + np.exp(-np.clip(x @ self.slopes, -30, 30)))

    def calibrate(self, texts, y: np.ndarray) -> None:
        """Fit the final step by Newton's method, with a pull towards the default weights."""
        x, start = np.array([(1.0, *self.matches(t)) for t in texts]), self.slopes.copy()
        for _ in range(60):
            p = 1 / (1 + np.exp(-np.clip(x @ self.slopes, -30, 30)))
            slope = x.T @ (p - y) + self.slopes - start
            curve = (x * (p * (1 - p))[:, None]).T @ x + np.eye(3)
            self.slopes = self.slopes - 0.5 * np.linalg.solve(curve, slope)


def terms(text: str) -> set[str]:
    words = set(WORD.findall(text.lower()))
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) >= n}


def learn_insults(texts, y: np.ndarray) -> dict[str, float]:
    """Terms that toxic documents have and others hardly have, with weights of up to 1.

    Copies of one toxic document would make all of its words telling. So each next term is the one that
    explains the most toxic documents without an insult so far, less a cost for clean ones with it;
    terms as frequent as the usual insult join them.
    """
    documents, clean = defaultdict(set), Counter()
    for i, text in enumerate(texts):
        if y[i]:
            for term in terms(text):
                documents[term].add(i)
    for i, text in enumerate(texts):
        if not y[i]:
            clean.update(t for t in terms(text) if t in documents)
    toxic, share = int(y.sum()), float(y.mean())
    left, weights = {}, {}
    for term, own in documents.items():
        n, other = len(own), clean[term]
        odds = ((n + 0.5) / toxic) / ((other + 0.5) / (len(y) - toxic))
        evidence = n * np.log(n / (n + other) / share) + (other and other * np.log(other / (n + other) / (1 - share)))
        if odds >= MIN_ODDS and evidence >= MIN_EVIDENCE:
            left[term], weights[term] = own, float(1 - 1 / odds)
    insults, open_documents = {}, set().union(*left.values())
    while left:
        best = max(left, key=lambda t: (len(left[t] & open_documents) - CLEAN_COST * clean[t], len(left[t]), t))
        insults[best] = weights[best]
        open_documents -= left.pop(best)
        left = {t: own for t, own in left.items() if own & open_documents}
    usual = np.median([len(documents[t]) for t in insults]) if insults else 0
    return insults | {t: w for t, w in weights.items() if len(documents[t]) >= usual and clean[t] * 100 < usual}


def learn_softeners(texts, y: np.ndarray, insults: dict[str, float]) -> frozenset[str]:
    """Words ahead of an insult in the same clause that clean documents have and toxic ones hardly have."""
    grammar, found = Grammar(insults), {0: Counter(), 1: Counter()}
    for text, toxic in zip(texts, y):
        ahead = set()
        for words in grammar.matched_clauses(text.lower()):
            at = [i for i, word in enumerate(words) if grammar.weight(word)]
            ahead.update(words[:at[-1]] if at else ())
        found[int(toxic)].update({w for w in ahead if not grammar.weight(w)} | {""})  # "" counts the documents
    clean, toxic = found[0], found[1]
    share = clean[""] / max(1, clean[""] + toxic[""])

    def telling(word: str) -> bool:
        n, other = clean[word], toxic[word]
        odds = ((n + 0.5) / (clean[""] + 1)) / ((other + 0.5) / (toxic[""] + 1))
        evidence = n * np.log(n / (n + other) / share) + (other and other * np.log(other / (n + other) / (1 - share)))
        return odds >= MIN_ODDS and evidence >= MIN_EVIDENCE

    return frozenset(w for w in clean if w and telling(w))


def fit_toxicity(docs: DataFrame, labels: DataFrame, fold: Column, per_class: int = SAMPLE_PER_CLASS) -> Grammar:
    """The grammar with insults and weights learned from at most ``per_class`` documents of each label outside ``fold``.

    Without documents of both labels only the threats and the default weights remain.
    """
    sample = labelled_sample(docs, labels, "toxic", fold, per_class)
    y = sample["y"].to_numpy(dtype=float)
    if len(set(y)) < 2:
        return Grammar({})
    insults = learn_insults(sample["text"], y)
    grammar = Grammar(insults, learn_softeners(sample["text"], y, insults))
    grammar.calibrate(sample["text"], y)
    return grammar


def score_toxicity(docs: DataFrame, grammar: Grammar, to: str = "score") -> DataFrame:
    """Add ``to`` double: how likely the whole text is toxic; null and empty texts match nothing."""
    send_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts))

    return docs.withColumn(to, score("text"))
