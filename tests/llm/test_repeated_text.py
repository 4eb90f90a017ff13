"""Removal of repeated 200-byte strings against a count of all windows."""

from __future__ import annotations

from collections import Counter

import numpy as np

from llm.samples import ODD_TEXTS, documents, words
from petalflow.llm import repeated_text as R


def brute_force(texts):
    """For each text, what is left and the removed runs."""
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 2, bool)
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i + 1:i + 201] = True
        edges = np.flatnonzero(np.diff(gone)).tolist()
        kept = bytes(b for b, g in zip(d, gone[1:]) if not g)
        out.append((len(d), [list(run) for run in zip(edges[::2], edges[1::2])], kept))
    return out


def sample_texts():
    shared, short = words(7, 60), words(8, 28)
    return [*ODD_TEXTS, "é" + shared + words(9, 50), words(10, 70) + shared, shared[3:] + shared[:250],
            short + words(11, 40), short + words(12, 40), "ab" * 400, "ü" * 300, words(13, 100)]


def check(spark, texts):
    got = {r["doc_id"]: (r["n_bytes"], r["spans"], bytes(r["kept"])) for r in R.without_repeats(
        documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)


def test_equal_to_brute_force(spark):
    check(spark, sample_texts())


def test_tiles_and_shards_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(R, "TILE", 2)
    check(spark, sample_texts())


def test_windows_are_found_across_shards():
    strips = [words(seed % 7, 60).encode()[seed:seed + 260] for seed in range(40)]
    cuts = np.cumsum([0, *map(len, strips)])
    data, times = np.frombuffer(b"".join(strips), np.uint8), np.ones(len(strips), np.int64)
    one = R.repeated_windows(data, cuts, times)
    assert one.any() and (R.repeated_windows(data, cuts, times, shard_bytes=900) == one).all()


def test_suffix_array_is_complete():
    for data in (b"abab" * 120 + words(3, 40).encode(), b"a" * 700, b"", b"\0\0b\0\0"):
        order = R.suffix_array(np.frombuffer(data, np.uint8)).tolist()
        assert order == sorted(range(len(data)), key=lambda i: data[i:])


def test_strips_that_share_most_of_their_bytes():
    # Strings over two letters have many long common parts that end in different places.
    rng = np.random.default_rng(4)
    base = rng.integers(97, 99, 600, dtype=np.uint8).tobytes()
    strips = [base[a:a + int(rng.integers(200, 290))] + bytes(rng.integers(97, 99, 3, dtype=np.uint8))
              for a in rng.integers(0, 300, 300).tolist()]
    cuts = np.cumsum([0, *map(len, strips)])
    seen = Counter(x[i:i + 200] for x in strips for i in range(len(x) - 199))
    want = [i + 200 <= len(x) and seen[x[i:i + 200]] > 1 for x in strips for i in range(len(x))]
    data, times = np.frombuffer(b"".join(strips), np.uint8), np.ones(len(strips), np.int64)
    for shard_bytes in (1 << 20, 5000):
        assert R.repeated_windows(data, cuts, times, shard_bytes).tolist() == want


def test_empty_table(spark):
    assert R.without_repeats(documents(spark, ["x"]).limit(0)).count() == 0
