"""Near-duplicate components against a brute-force comparison of all shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np

from llm.samples import ODD_TEXTS, documents, words
from petalflow.llm import near_duplicates as N
from petalflow.llm.components import components


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute_force(rows):
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def altered(text, rng, changes):
    parts = text.split(" ")
    for _ in range(changes):
        parts[rng.randrange(len(parts))] = f"new{rng.randrange(10_000)}"
    return " ".join(parts)


def near_texts():
    """Chains of copies of copies, from nearly equal to just too different, and odd texts."""
    rng, texts = random.Random(3), list(ODD_TEXTS)
    for seed in range(6):
        text = words(100 + seed, 150)
        texts.append(text.upper())
        for changes in (1, 2, 3, 4, 5, 6, 8):
            texts.append(altered(text, rng, changes))
            text = texts[-1] if changes % 2 else text
    return texts


def test_components_equal_brute_force(spark):
    docs = documents(spark, near_texts())
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in N.near_duplicates(docs).collect()}
    assert got == brute_force([(r["doc_id"], r["text"]) for r in docs.collect()])


def test_groups_over_the_tile_size_are_compared_whole(spark, monkeypatch):
    monkeypatch.setattr(N, "TILE", 5)
    docs = documents(spark, near_texts())
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in N.near_duplicates(docs).collect()}
    assert got == brute_force([(r["doc_id"], r["text"]) for r in docs.collect()])


def test_signatures_within_the_threshold_share_a_key():
    rng = np.random.default_rng(5)
    one = rng.integers(0, 1 << 16, (1, N.HASHES), dtype=np.uint16)
    own = set(N.chunk_keys(one)[0].tolist())
    for differences in range(N.FARTHEST + 1):
        for _ in range(60):
            other = one.copy()
            # The hardest case: differences lie as evenly over the chunks as they can.
            order = rng.permuted(np.arange(N.HASHES).reshape(-1, N.CHUNK), axis=1)[rng.permutation(N.HASHES // N.CHUNK)]
            other[0, order.T.ravel()[:differences]] += 1
            assert (other != one).sum() == differences and own & set(N.chunk_keys(other)[0].tolist())


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rows = [(1, words(5, 40)), (1, words(5, 40)), (None, words(5, 40)), (2, words(5, 40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r["doc_id"]), r["component_id"], r["kept"]) for r in N.near_duplicates(docs).collect())
    assert got == [("1", 1, True), ("1", 1, True), ("2", 1, False), ("None", None, True)]
    assert N.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (5, 5)], "a long, b long")
    assert {r["node"]: r["component"] for r in components(edges).collect()} == {
        **{i: 0 for i in range(41)}, 99: 99, 100: 99}
