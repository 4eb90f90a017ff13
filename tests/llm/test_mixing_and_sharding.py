"""Source quotas, shard sizes and links, on small tables with odd rows."""

from __future__ import annotations

import random
from collections import defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from llm.samples import ODD_TEXTS, documents, words
from petalflow.llm import mixing as M
from petalflow.llm import sharding as S

SOURCES = ["a", "b", "c", "d", None]


def expected_targets(sizes):
    """Share the mix by weight; sources that would give more than twice their size give that."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: M.WEIGHTS[i % 3] for i, name in enumerate(names)}
    left, open_ones, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_ones:
        level = left / sum(weights[n] for n in open_ones)
        full = {n for n in open_ones if level * weights[n] > 2 * sizes[n]}
        if not full:
            return target | {n: level * weights[n] for n in open_ones}
        target |= {n: 2.0 * sizes[n] for n in full}
        left -= sum(2 * sizes[n] for n in full)
        open_ones -= full
    return target


def mixed(spark):
    texts = [*ODD_TEXTS[:7], *(words(i, 20 + 7 * i % 90) for i in range(120))]
    docs = documents(spark, texts, sources=SOURCES).withColumn("target", F.lit("an older column"))
    return M.with_taken(docs.withColumn("size", M.word_count(F.col("text"))))


def test_targets_and_taken_words(spark):
    rows = mixed(spark).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    assert target == pytest.approx(expected_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= M.BLOCK_WORDS for s in sizes)
    assert sorted(map(str, rows)) == sorted(map(str, mixed(spark).collect()))


def highest_quotients(claims, seats, least=0):
    """Give out the seats one by one."""
    got = [least * (claim > 0) for claim in claims]
    for _ in range(seats - sum(got)):
        best = max(range(len(claims)), key=lambda i: (claims[i] / (2 * got[i] + 1), -i))
        got[best] += 1
    return got


@pytest.mark.parametrize("least", [0, 1])
def test_blocks_go_to_the_highest_quotients(spark, least):
    rng = random.Random(5)
    groups = [([rng.choice([0, 1, 3, 3, 40, 700, 9000]) + 1 - (i % 4 == 0) for i in range(n)], seats)
              for n, seats in [(1, 1), (3, 3), (5, 40), (12, 13), (12, 900), (40, 41), (40, 2500)]]
    rows = [(g, i, float(claim), seats) for g, (claims, seats) in enumerate(groups) for i, claim in enumerate(claims)]
    # Ties go by the first columns, so the place stands before the claim.
    found = M.apportioned(spark.createDataFrame(rows, "g int, i int, claim double, seats long"), "g", "claim", "seats",
                          "got", least).orderBy("g", "i").collect()
    for g, (claims, seats) in enumerate(groups):
        if any(claims):
            assert [r["got"] for r in found if r["g"] == g] == highest_quotients(claims, seats, least), g


def test_documents_without_ids_spread_over_the_shards(spark, monkeypatch):
    monkeypatch.setattr(M, "SHARD_ROWS", 20)
    monkeypatch.setattr(M, "LEAST_ROWS", 20)
    docs = documents(spark, [words(i, 30) for i in range(200)]).withColumn("doc_id", F.lit(None).cast("long"))
    assert M.mixed_documents(docs).agg(F.sum(M.word_count(F.col("text")))).first()[0] == pytest.approx(9000, abs=16)


def test_small_sources_keep_their_share_of_a_table_with_many_shards(spark, monkeypatch):
    monkeypatch.setattr(M, "SHARD_ROWS", 50)
    rows = spark.range(20_000).selectExpr("id AS doc_id", "CASE WHEN id < 400 THEN 'b' WHEN id < 402 THEN 'c' ELSE 'a' END AS source",
                                          "IF(id < 402, 3, 20 + id % 7) AS size")
    for r in M.with_taken(rows).groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect():
        assert r["taken"] > 0 and abs(r["taken"] - r["target"]) <= M.BLOCK_WORDS, r


def test_the_mix_holds_the_taken_words(spark):
    docs = documents(spark, [words(i, 50) for i in range(30)] + [None, ""], sources=SOURCES)
    mix = M.mixed_documents(docs)
    assert mix.columns == docs.columns
    taken = M.with_taken(docs.withColumn("size", M.word_count(F.col("text")))).agg(F.sum("taken")).first()[0]
    assert mix.agg(F.sum(M.word_count(F.col("text")))).first()[0] == taken
    assert M.mixed_documents(docs.limit(0)).count() == 0


def sharded(docs, shards=5):
    text = F.col("text")
    return S.assign_shards(docs.withColumn("shard", F.lit(-1)), S.text_link(text), F.col("doc_id"), S.text_size(text),
                           shards).collect()


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [words(i % 150, 40) for i in range(400)] + [None, None, "", ""]
    rows = sharded(documents(spark, texts))
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    size, homes = defaultdict(int), defaultdict(set)
    for r in rows:
        size[r["shard"]] += len((r["text"] or "").encode()) + 16
        if r["text"] is not None:
            homes[r["text"]].add(r["shard"])
    assert set(size) == set(range(5))
    assert max(size.values()) - min(size.values()) <= 2 * 1100  # no more than a few documents apart
    assert sum(len(h) > 1 for h in homes.values()) <= 8


def test_a_text_with_most_rows_fills_as_few_shards_as_it_needs(spark):
    rows = sharded(documents(spark, [words(0, 40)] * 300 + [words(i, 40) for i in range(1, 201)]))
    common = defaultdict(int)
    for r in rows:
        common[r["shard"]] += r["text"] == words(0, 40)
    assert len([n for n in common.values() if n > 15]) <= 4
    assert S.assign_shards(documents(spark, ["x"]).limit(0), F.col("doc_id"), F.col("doc_id"), F.lit(1)).count() == 0


def test_job_gives_even_shards_of_all_documents(spark, sf001):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    size, slots = defaultdict(int), defaultdict(list)
    for r in S.document_shards(spark, sf001).collect():
        data = (docs.pop(r["doc_id"]) or "").encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(data) + 16, crc32(data), "bytes")
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert not docs and all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert len(size) == S.SHARDS and max(size.values()) - min(size.values()) < 0.02 * sum(size.values()) / S.SHARDS
