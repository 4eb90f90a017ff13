"""Held-out accuracy of the language, quality and toxicity models, and their results for odd texts."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm.samples import ODD_TEXTS, documents
from petalflow.llm import languages, quality, toxicity


def held_out(spark, folder, scores, column):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(column).alias("label"))
    return scores.filter("held_out").join(labels, "doc_id").groupBy("label").agg(
        F.avg("predicted").alias("rate"), F.count("*").alias("n"))


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = languages.document_languages(spark, sf001).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_quality_of_held_out_documents(spark, sf001):
    rate = {r["label"]: r["rate"] for r in held_out(spark, sf001, quality.document_quality(spark, sf001), "quality").collect()}
    assert rate[1] > 0.95 and rate[0] < 0.5


def test_toxicity_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rate = {r["label"]: r["rate"] for r in held_out(spark, folder, toxicity.document_toxicity(spark, folder), "toxic").collect()}
    assert rate[1] > 0.8 and rate[0] < 0.06


def test_mixed_languages_are_told_apart():
    german, spanish = "der hund und die katze sind nicht im haus ", "el perro y la gata no estan en la casa "
    texts = {"de": german * 30, "es": spanish * 30}
    counts = []
    for text in texts.values():
        cells, _ = languages.trigrams([text])
        counts.append(np.bincount(cells, minlength=1 << languages.CELL_BITS) + 0.01)
    table = np.log(np.array([c / c.sum() for c in counts]).T).astype(np.float32)
    model = languages.LanguageModel(("de", "es"), np.ascontiguousarray(table))
    mix = model.mixtures([german * 6, spanish * 6, german * 9 + spanish * 3, "", "123"])
    assert mix[0].tolist() == pytest.approx([1, 0], abs=0.01) and mix[1].tolist() == pytest.approx([0, 1], abs=0.01)
    assert 0.6 < mix[2][0] < 0.85 and mix[3:].sum() == 0


def test_every_language_of_a_text_is_listed():
    # Five made-up languages with letters of their own.
    rng = np.random.default_rng(2)
    names, texts = tuple("abcde"), []
    for i in range(5):
        letters = list("abcdefghijklmnopqrstuvwxy"[5 * i:5 * i + 5])
        texts.append(" ".join("".join(rng.choice(letters, 5)) for _ in range(300)) + " ")
    counts = [np.bincount(languages.trigrams([text])[0], minlength=1 << languages.CELL_BITS) + 0.01 for text in texts]
    table = np.log(np.array([c / c.sum() for c in counts]).T).astype(np.float32)
    mix = languages.LanguageModel(names, np.ascontiguousarray(table)).mixtures(["".join(texts), "\u0662\u0660\u0662\u0664 12", "\u00bd \u00b2"])
    assert (mix[0] > 0.1).all() and mix[1:].sum() == 0


def test_lexicons_may_have_any_number_of_letters():
    terms = [toxicity.Term(chr(0x4E00 + i) + chr(0x5E00 + i)) for i in range(400)]
    _, _, hit, _ = toxicity.hits_in(toxicity.Matcher(terms), [terms[399].text])
    assert hit.tolist() == [2 * 399]


def edits(word):
    """The word, and all words that one added, dropped or changed letter makes of it."""
    letters = "abxz"
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({word} | {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters})


def test_the_automaton_accepts_exactly_the_allowed_edits():
    terms = [toxicity.Term("abaxab"), toxicity.Term("xabb"), toxicity.Term("zzab", stem=True)]
    matcher = toxicity.Matcher(terms)
    words = ["".join(w) for n in range(1, 6) for w in itertools.product("abxz", repeat=n)]
    words += sorted(edits("abaxab")) + ["abaxabzz", "baxabab"]
    text, number, hit, _ = toxicity.hits_in(matcher, [" ".join(words)])
    got = {words[n]: int(h) for n, h in zip(number, hit)}
    want = {w: 0 if w == "abaxab" else 1 for w in words if w in edits("abaxab")}
    want |= {w: 2 for w in words if w == "xabb"} | {w: 4 for w in words if w.startswith("zzab")}
    assert got == want


def test_quotation_counts_less_and_misspellings_count():
    model = toxicity.ToxicityModel((toxicity.Term("badword"),), (0.95, 0.6), 0.01)
    plain, quoted, wrong, none = model.scores(["You BADWORD!", 'They wrote "badword" on it', "a badwrd", "a word"])
    assert plain > wrong > toxicity.THRESHOLD > quoted > none == 0.01


@pytest.mark.parametrize("score", [
    lambda docs: quality.score_documents(docs, quality.fit([], [], [])),
    lambda docs: quality.score_documents(docs, quality.fit(["good text here"] * 8 + ["!!!! ####"] * 8,
                                                           [1] * 8 + [0] * 8, [1.0] * 16)),
    lambda docs: toxicity.score_toxicity(docs, toxicity.fit([], [], [])),
    lambda docs: languages.identify(docs, languages.learn(docs)),
    lambda docs: languages.identify(docs, languages.learn(docs.limit(0)))])
def test_odd_texts_have_scores(spark, score):
    docs = documents(spark, ODD_TEXTS).withColumn("score", F.lit("an older column"))
    rows = {r["doc_id"]: r for r in score(docs).collect()}
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in rows.values())
    if "lang_pred" in rows[0]:
        assert {rows[i]["lang_pred"] for i in (0, 1, 2, 4)} == {"und"}
    assert score(docs.limit(0)).count() == 0
