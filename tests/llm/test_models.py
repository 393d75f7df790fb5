"""Accuracy of the fitted models on held-out labels, and scores of odd texts."""

import itertools
import os

import numpy as np
import pytest

from shipflow.llm import jobs, quality, toxicity
from shipflow.llm.labelled import held_out
from shipflow.llm.transducers import Transducer

# Made up for the tests.
ODD_TEXTS = [None, "", " \n", "word", "a" * 50_000, "fine words here. " * 4000, "日本語 😀", "one", "one"]


@pytest.mark.parametrize("job, label, least", [(jobs.quality_scores, "quality", 0.97), (jobs.toxicity_scores, "toxic", 0.97)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    folder = os.path.join(data_root, "sf0.1")
    got = job(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").toPandas()
    right = got["predicted"] == got[label]
    assert right.mean() > least and right[got[label] == 1].mean() > 0.8 and right[got[label] == 0].mean() > 0.9
    assert got["score"].between(0, 1).all()


@pytest.mark.parametrize("some_labels", [True, False])
def test_odd_texts_and_missing_labels(spark, some_labels):
    docs = spark.createDataFrame([(i if i else None, t, 0.5, "x") for i, t in enumerate(ODD_TEXTS)],
                                 "doc_id bigint, text string, score double, y string")
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(12)] + [(3, 0, 0), (None, 1, 1), (4, None, None)],
                                   "doc_id bigint, quality int, toxic int").limit(100 if some_labels else 0)
    for fit, score in ((quality.fit_quality, quality.score_quality), (toxicity.fit_toxicity, toxicity.score_toxicity)):
        got = [r["score"] for r in score(docs, fit(docs, labels, held_out(4, 2))).collect()]
        assert len(got) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in got) and got[0] == got[1] and got[-1] == got[-2]
        assert score(docs.limit(0), fit(docs, labels, held_out(4, 2))).count() == 0


def test_grammar_weighs_negation_report_and_aim():
    grammar = toxicity.Grammar({"fool": 0.9, "scoun*": 0.8})  # invented lexicon of mild words
    weight = lambda text: grammar.matches(text)[0]
    assert weight("you are a fool") > weight("what a fool") > weight("he said what a fool it is") * 0.9 > 0
    assert weight("it is not a fool") < weight("it is a fool") and weight("scoundrels") == pytest.approx(0.8)
    assert weight("good day, kill the lights") == 0 < weight("they will hurt you")


def test_grammar_reads_long_clauses_from_their_start():
    grammar, far = toxicity.Grammar({"fool": 0.9}), "and so on " * 60  # invented lexicon of a mild word
    weight = lambda text: grammar.matches(text)[0]
    assert weight(f"they {far} will hurt someone") == weight("they will hurt someone") > 0
    assert weight(f"someone said {far} what a fool") == weight("someone said what a fool") < weight(f"someone said, {far} what a fool")


def test_composition_equals_one_transducer_after_the_other():
    """On every short clause, the composed grammar weighs what its parts give when each reads the output of the one before."""
    parts = [toxicity.insults_hit(), toxicity.targets_aim(), toxicity.threats_hit(), toxicity.negations_weaken(), toxicity.reports_weaken()]
    whole = toxicity.clause_grammar()

    def one_by_one(symbols, starts):
        states, total = list(starts), 0.0
        for symbol in symbols:
            factor = 1.0
            for i, part in enumerate(parts):
                states[i], symbol, by = part.step(states[i], symbol)
                factor *= by
            total += factor * (symbol == toxicity.HIT)
        return total if all(s in p.ends for s, p in zip(states, parts)) else 0.0

    for length in range(5):
        for symbols in itertools.product(toxicity.ALPHABET, repeat=length):
            want = max(one_by_one(symbols, starts) for starts in itertools.product(*(p.starts for p in parts)))
            assert whole.heaviest([(s, 1.0) for s in symbols], toxicity.HIT) == pytest.approx(want)


def test_paths_that_end_elsewhere_do_not_count():
    pair = Transducer((0,), frozenset({2}), {(0, "a"): (1, "x", 2.0), (1, "b"): (2, "x", 3.0)})
    assert pair.heaviest([("a", 1.0)], "x") == 0 and pair.heaviest([("a", 1.0), ("b", 0.5)], "x") == 3.5


def test_words_that_soften_an_insult_are_learned():
    # Invented sentences with a mild word: clean documents quote it after "allegedly", toxic ones do not.
    texts = [f"report {i}, allegedly a fool" for i in range(40)] + [f"note {i}, what a fool" for i in range(40)]
    found = toxicity.learn_softeners(texts, np.repeat([0.0, 1.0], 40), {"fool": 0.9})
    assert found == {"allegedly"}
    grammar = toxicity.Grammar({"fool": 0.9}, found)
    assert grammar.matches("allegedly a fool")[0] < grammar.matches("a fool")[0]
