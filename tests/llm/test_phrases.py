"""Collocations against counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import xxhash

from petalflow.llm import phrases as P
from tests.llm.samples import ODD_TEXTS, documents


def brute_force(rows, least, best):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for length in range(1, 6):
                counts[lang].update(" ".join(words[i:i + length]) for i in range(len(words) - length + 1))
    out = []
    for lang, f in counts.items():
        n, found = totals[lang], []
        candidates = {p: a for p, a in f.items() if a >= least and " " in p}
        for phrase, a in candidates.items():
            if any(f" {phrase} " in f" {other} " and b >= a for other, b in candidates.items() if len(other) > len(phrase)):
                continue
            words = phrase.split(" ")
            parts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, (l, r) = min((1000 * a * n // (l * r), k, (l, r)) for k, (l, r) in enumerate(parts))
            found.append((-score, -a, phrase.encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def prose(seed, n):
    """Made-up text with a few fixed expressions among random words."""
    rng = random.Random(seed)
    fixed = ["New York City", "in the middle of", "straße nach Ötz", "a a a a", "x\x00y z"]
    return "".join(rng.choice([f"w{min(int(rng.expovariate(0.1)), 60)}", rng.choice(fixed)])
                   + rng.choice([" ", " ", " ", "  ", "\t", ". ", ", ", "\n", "!"]) for _ in range(n))


def check(spark, rows, least=5, best=40):
    table = spark.createDataFrame([(lang, text, "x", 1) for lang, text in rows], "lang string, text string, phrase string, n int")
    got = sorted(tuple(r) for r in P.collocations(table, least, best).collect())
    assert got == brute_force(rows, least, best)
    return got


def rows(n=60):
    langs = ["en", "de", None, "und", ""]
    return [(langs[i % 5], prose(i, 150)) for i in range(n)] + [("en", text) for text in ODD_TEXTS]


def test_equals_counting_every_phrase(spark):
    assert check(spark, rows())


def test_bursting_and_spilling_change_nothing(spark, monkeypatch):
    for name, value in {"BURST": 3, "HELD_PHRASES": 200, "HELD_WORDS": 50, "CHUNK_BYTES": 300}.items():
        monkeypatch.setattr(P, name, value)
    # Functions sent to workers take these values along only if they run here.
    got = Counter()
    words, trie = P.Words(), P.PhraseTrie()
    text = prose(7, 3000).encode()
    for chunk in P.chunks([text]):
        for phrases, counts in P.counted(words.numbers(chunk), 1, 5):
            trie.add(phrases, counts)
        for batch in P._run("en", trie.spill(100), words.words):
            for row in batch.to_pylist():
                got[row["phrase"]] += row["f"]
    assert trie.burst and len(trie) <= 100
    for batch in P._run("en", trie.spill(0), words.words):
        for row in batch.to_pylist():
            got[row["phrase"]] += row["f"]
    expected = Counter()
    for piece in re.split(r"[.,;:!?\x0A-\x0D]", text.decode().translate({c: c + 32 for c in range(65, 91)})):
        found = re.findall(r"[^\x20\x09]+", piece)
        for length in range(1, 6):
            expected.update(" ".join(found[i:i + length]) for i in range(len(found) - length + 1))
    assert got == expected


def runs_and_most_held(monkeypatch, texts, shortest, longest, frequent):
    """Counts of phrases, and the most phrases and words held at any time, if only `frequent` words or pairs are marked."""
    most = Counter()

    class Trie(P.PhraseTrie):
        def add(self, phrases, counts):
            super().add(phrases, counts)
            most["phrases"] = max(most["phrases"], len(self))

    class Words(P.Words):
        def __missing__(self, word):
            most["words"] = max(most["words"], len(self))
            return super().__missing__(word)

    monkeypatch.setattr(P, "PhraseTrie", Trie)
    monkeypatch.setattr(P, "Words", Words)
    marks = np.zeros(1 << P.FILTER_BITS - 6, np.uint64)
    for phrase in frequent:
        hashed = [xxhash.xxh64_intdigest(word.encode(), 42) for word in phrase.split(" ")]
        bit = (hashed[0] if len(hashed) == 1 else (hashed[0] << 1) % 2**64 ^ hashed[1]) >> 64 - P.FILTER_BITS
        marks[bit >> 6] |= np.uint64(1 << (bit & 63))
    docs, got = pa.record_batch({"lang": ["en"] * len(texts), "text": texts}), Counter()
    for batch in P.counted_runs([docs], shortest, longest, marks):
        for row in batch.to_pylist():
            got[row["phrase"]] += row["f"]
    return got, most


def test_rare_words_are_not_held(monkeypatch):
    # Made-up text: a fixed expression between words that occur once.
    texts = [None, "", " . "] + [f"rare{i} new york city other{i}" for i in range(500)]
    got, most = runs_and_most_held(monkeypatch, texts, 2, 2, ["new", "york", "city"])
    assert got == {"new york": 500, "york city": 500} and most["words"] == 3
    got, most = runs_and_most_held(monkeypatch, texts, 3, 5, ["new york", "york city"])
    assert got == {"new york city": 500} and most["words"] == 3


def test_phrases_are_spilled_after_each_length(monkeypatch):
    monkeypatch.setattr(P, "HELD_PHRASES", 50)
    # Made-up text: all phrases of a chunk of 100 words differ.
    words = [f"w{i}" for i in range(100)]
    got, most = runs_and_most_held(monkeypatch, [" ".join(words)], 3, 5, map(" ".join, zip(words, words[1:])))
    assert got == {" ".join(words[i:i + n]): 1 for n in (3, 4, 5) for i in range(101 - n)}
    assert most["phrases"] <= 50 + 98


def test_no_rows_and_no_frequent_phrases(spark):
    assert check(spark, []) == []
    assert check(spark, [("en", "one two three"), (None, None)]) == []


def test_scores_beyond_64_bits(spark):
    row = spark.sql("SELECT cast(a as decimal(19,0)) * cast(n as decimal(19,0)) * 1000BD "
                    "div (cast(l as decimal(19,0)) * cast(r as decimal(19,0))) AS score "
                    "FROM VALUES (4000000000001L, 90000000000007L, 5000000000003L, 6000000000001L) AS t(a, n, l, r)").first()
    assert row["score"] == 1000 * 4000000000001 * 90000000000007 // (5000000000003 * 6000000000001)


def test_job_over_all_documents(spark, sf001):
    docs = [(r["lang"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in P.document_phrases(spark, sf001).collect()) == brute_force(docs, 100, 2000)
