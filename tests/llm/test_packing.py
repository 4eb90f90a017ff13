"""Packed windows: every token once, in order, with little padding."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from petalflow.llm import packing as P
from tests.llm.samples import ODD_TEXTS, documents, words


def expected_ids(texts):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    model.encode_special_tokens = True
    return [model.encode(text or "", add_special_tokens=False).ids + [0] for text in texts]


def unpacked(rows, size):
    """Ids of each document, after the layout of all windows was checked."""
    parts, lengths = defaultdict(list), []
    assert len({row["sequence_id"] for row in rows}) == len(rows)
    for row in rows:
        ids, at = np.frombuffer(row["ids"], "<u4"), 0
        for piece in row["pieces"]:
            assert piece["offset"] == at and piece["length"] > 0
            at += piece["length"]
            parts[piece["doc_id"]].append((piece["start"], ids[piece["offset"]:at].tolist(), piece["doc_tokens"]))
        assert at == len(ids) <= size
        lengths.append(at)
    for doc_id, found in parts.items():
        found.sort()
        whole = [token for _, ids, _ in found for token in ids]
        assert [start for start, _, _ in found] == [sum(len(p[1]) for p in found[:i]) for i in range(len(found))]
        assert {total for *_, total in found} == {len(whole)}
        parts[doc_id] = whole
    return parts, lengths


def test_every_token_lies_in_one_window(spark):
    texts = [*ODD_TEXTS, "<|endoftext|>", "x" + " " * 200_000 + "y", *(words(i, 1 + i * 7 % 900) for i in range(300))]
    rows = P.pack(documents(spark, texts).withColumn("ids", P.F.lit(1)), P.Encoder()).collect()
    parts, lengths = unpacked(rows, P.WINDOW)
    assert parts == dict(enumerate(expected_ids(texts)))
    assert all(length & (length - 1) == 0 for length in lengths)


def test_fewer_documents_are_cut_than_windows_end(spark):
    texts = [words(i, 20 + i * 37 % 200) for i in range(2000)]
    rows = P.pack(documents(spark, texts).coalesce(1), P.Encoder()).collect()
    pieces = [piece for row in rows for piece in row["pieces"]]
    # Text cut into windows without placement would be cut at every window's end.
    assert len(pieces) - len(texts) < 0.6 * len(rows)


def test_placement_keeps_the_sum_of_squares_smallest():
    rng = np.random.default_rng(1)
    waiting = P.OpenWindows(16)
    for length in rng.integers(1, 16, 500).tolist():
        before = waiting.counts.copy()
        options = []
        for level in range(17 - length):
            if level and not before[level]:
                continue
            after = before.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 16
            options.append((after ** 2).sum())
        waiting.place(P.Piece(1, length, 0, np.zeros(length, np.uint32)))
        assert (waiting.counts ** 2).sum() == min(options)
        assert waiting.counts.tolist() == [0, *map(len, waiting.levels[1:])]


def test_closing_early_loses_nothing(monkeypatch):
    monkeypatch.setattr(P, "OPEN_TOKENS", 100)
    docs = [(i, np.arange(length, dtype=np.uint32)) for i, length in enumerate([30, 9, 33, 60, 1, 64, 65, 200, 33, 33, 33])]
    tokens = defaultdict(list)
    for window in P.packed_windows(docs, 64):
        for piece in window:
            assert piece.start == piece.ids[0]
            tokens[piece.doc_id] += piece.ids.tolist()
    assert {i: sorted(ids) for i, ids in tokens.items()} == {i: ids.tolist() for i, ids in docs}


def test_missing_ids_repeats_and_no_rows(spark):
    docs = documents(spark, ["a b c"] * 3).withColumn("doc_id", P.F.lit(None).cast("long"))
    rows = P.pack(docs, P.Encoder()).collect()
    assert sum(len(row["pieces"]) for row in rows) >= 3 and sum(len(row["ids"]) for row in rows) == 4 * 3 * 4
    assert P.pack(documents(spark, []), P.Encoder()).count() == 0


def test_padding_fills_windows(spark):
    rows = P.padded(P.pack(documents(spark, ["a b c"]), P.Encoder()), 8).collect()
    assert all(len(row["ids"]) == 32 for row in rows)


def test_job_gives_checksums_of_all_documents(spark, sf001):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = defaultdict(list)
    for r in P.document_pieces(spark, sf001).collect():
        found[r["doc_id"]].append(r)
    for doc_id, ids in zip(docs, expected_ids(docs.values())):
        at = 0
        for r in sorted(found[doc_id], key=lambda r: r["start"]):
            part = np.array(ids[at:at + r["length"]], "<u4")
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(part.tobytes()))
            at += r["length"]
        assert at == len(ids)
