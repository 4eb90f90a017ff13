"""Benchmark questions found in documents, also with other numbers, names and units."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from llm.samples import ODD_TEXTS, documents, words
from petalflow.llm import decontamination as D

QUESTION = ("At the market Anna has 12 apples and gives 5 apples to her brother Tom, how many apples does Anna "
            "have left after 3 days?")


def found(spark, texts, questions=(QUESTION,)):
    items = spark.createDataFrame([(i, q, "x") for i, q in enumerate(questions)], "item_id long, text string, key string")
    rows = D.contaminated(documents(spark, texts), items).collect()
    return {(r["doc_id"], r["item_id"]): r["exact"] for r in rows}


def test_exact_and_reparameterised_questions(spark):
    other = QUESTION.replace("Anna", "Maria").replace("12", "1,250").replace("Tom", "Peter").replace("3 days", "9 weeks")
    texts = [*ODD_TEXTS, f"Intro.\n{QUESTION} Outro.", other, QUESTION[:40], words(4, 200)]
    assert found(spark, texts) == {(9, 0): True, (10, 0): False}


def test_inconsistent_values_are_another_question(spark):
    # The same words, but what was one name stands for three people here.
    question = "Then Anna met a friend of hers and so Anna went home with her while Anna was still thinking about it all."
    names = iter(["Maria", "Laura", "Julia"])
    mixed = " ".join(next(names) if word == "Anna" else word for word in question.split())
    assert found(spark, [question.replace("Anna", "Maria"), mixed], [question]) == {(0, 0): False}


def test_short_and_missing_questions_match_nothing(spark):
    assert found(spark, [*ODD_TEXTS, "too short"], ["too short", "", None]) == {}
    docs = documents(spark, ["x"]).limit(0)
    assert D.contaminated(docs, docs.selectExpr("doc_id AS item_id", "text")).count() == 0


def test_a_question_split_over_two_documents_is_in_neither(spark):
    assert found(spark, [QUESTION[:40], QUESTION[40:80]]) == {}


def test_questions_without_a_full_window_are_found(spark):
    questions = ["Solve for x: 3 + 5 = 20 - 7x, where x > 0.", "Let f(x) = 3x^2 + 2x + 1. Find f(4).",
                 "What is the capital city of France?", "What is 7 + 5?"]
    texts = [f"{words(i, 30)} {question} 12 {words(i + 9, 30)}" for i, question in enumerate(questions)]
    texts += ["What is the capital city of Spain?", "What is 8 + 6?", words(5, 200)]
    assert found(spark, texts, questions) == {(0, 0): True, (1, 1): True, (2, 2): True, (3, 3): True, (4, 2): False}


def test_several_versions_in_one_document_are_found(spark):
    first = QUESTION.replace("Anna", "Maria").replace("12", "20").replace("Tom", "Peter").replace("5", "7")
    second = QUESTION.replace("Anna", "Laura").replace("12", "31").replace("Tom", "Paul").replace("5", "9")
    looser = second.replace("how many", "now tell me how many")
    texts = [f"{first} {second}", f"{first}\n{words(3, 300)}\n{second}", f"{looser} {first} {looser}"]
    assert found(spark, texts) == {(0, 0): False, (1, 0): False, (2, 0): False}


def test_short_questions_of_any_length_are_found_at_their_opening(spark):
    # Made-up questions of 3 to 9 words; the texts hold each one, its opening alone, and one cut off by the text's end.
    questions = [f"{words(50 + n, n)}?" for n in range(3, 10)]
    texts = [f"{words(90 + i, 20)}\n{question}" for i, question in enumerate(questions)]
    texts += [" ".join(question.split()[:-1]) for question in questions]
    assert set(found(spark, texts, questions)) >= {(i, i) for i in range(7)}
    assert not [pair for pair in found(spark, texts[7:], questions) if pair[1] < 5]


def test_memory_does_not_follow_the_batch():
    text = words(7, 3_000)
    batch = pa.record_batch({"key": list(range(400)), "text": [text] * 400})
    next(D._window_rows()(iter([batch.slice(0, 1)])))
    tracemalloc.start()
    try:
        keys = {key for part in D._window_rows()(iter([batch])) for key in part["key"].to_pylist()}
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(keys) == 400 and peak < 30e6


def test_windows_do_not_depend_on_the_text_before():
    # "minutes" is a unit after a number, but not after the number that ends another text.
    text = "minutes went by before anybody in the house said another word"
    alone = [part[1].tolist() for part in D.template_windows([text])]
    after = [part[1][part[0] == 1].tolist() for part in D.template_windows(["There were 5", text])]
    assert after == alone
