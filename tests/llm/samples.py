"""Small made-up documents for the tests of the training-data operators."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int, vocabulary: int = 400) -> str:
    """`n` words of an invented language."""
    rng = random.Random(seed)
    return " ".join("".join(random.Random(rng.randrange(vocabulary)).choices("abdeiklmnorstu", k=6)) for _ in range(n))


def documents(spark, texts, **columns):
    """A documents table of these texts; ids count from 0."""
    sources, langs = columns.get("sources", ["web"]), columns.get("langs", ["en"])
    return spark.createDataFrame(
        [(i, text, langs[i % len(langs)], sources[i % len(sources)], None if text is None else len(text))
         for i, text in enumerate(texts)], DOCUMENTS)


#: Null, empty and wordless texts, a word, repeats, and a very long text.
ODD_TEXTS = [None, "", " \t\n ", "word", "!?", words(1, 60), words(1, 60), words(2, 30_000), "word"]
